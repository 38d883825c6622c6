"""The export format: its 40 columns, their header labels and value kinds.

An export file names its columns with French header labels that contain
accents, dots, a question mark and, for one column, a leading space. Stored
tables use the snake-case names below; every report that speaks to a person
(profiles, the data card) uses the header label.
"""

from __future__ import annotations

from dataclasses import dataclass

DOUBLE = "double"
TEXT = "text"


@dataclass(frozen=True)
class ExportColumn:
    position: int
    name: str
    label: str
    kind: str


# The 40 export columns in file order: stored name, exact export header label,
# and value kind (identifier text, 14 measures read as doubles, 22 measures
# that stay text because they mix numbers with the token 'ND').
_COLUMNS = [
    ("perimetre", "Périmètre", TEXT),
    ("nature", "Nature", TEXT),
    ("date_text", "Date", TEXT),
    ("heures", "Heures", TEXT),
    ("consommation", "Consommation", DOUBLE),
    ("prevision_j1", "Prévision J-1", DOUBLE),
    ("prevision_j", "Prévision J", DOUBLE),
    ("fioul", "Fioul", DOUBLE),
    ("charbon", "Charbon", DOUBLE),
    ("gaz", "Gaz", DOUBLE),
    ("nucleaire", "Nucléaire", DOUBLE),
    ("eolien", "Eolien", DOUBLE),
    ("solaire", "Solaire", DOUBLE),
    ("hydraulique", "Hydraulique", DOUBLE),
    ("pompage", "Pompage", DOUBLE),
    ("bioenergies", "Bioénergies", DOUBLE),
    ("ech_physiques", "Ech. physiques", DOUBLE),
    ("taux_co2", "Taux de Co2", DOUBLE),
    ("ech_comm_angleterre", "Ech. comm. Angleterre", TEXT),
    ("ech_comm_espagne", "Ech. comm. Espagne", TEXT),
    ("ech_comm_italie", "Ech. comm. Italie", TEXT),
    ("ech_comm_suisse", "Ech. comm. Suisse", TEXT),
    ("ech_comm_allemagne_belgique", "Ech. comm. Allemagne-Belgique", TEXT),
    ("fioul_tac", "Fioul - TAC", TEXT),
    ("fioul_cogen", "Fioul - Cogén.", TEXT),
    ("fioul_autres", "Fioul - Autres", TEXT),
    ("gaz_tac", "Gaz - TAC", TEXT),
    ("gaz_cogen", "Gaz - Cogén.", TEXT),
    ("gaz_ccg", "Gaz - CCG", TEXT),
    ("gaz_autres", "Gaz - Autres", TEXT),
    ("hydraulique_fil_eau_eclusee", "Hydraulique - Fil de l?eau + éclusée", TEXT),
    ("hydraulique_lacs", "Hydraulique - Lacs", TEXT),
    ("hydraulique_step_turbinage", "Hydraulique - STEP turbinage", TEXT),
    ("bioenergies_dechets", "Bioénergies - Déchets", TEXT),
    ("bioenergies_biomasse", "Bioénergies - Biomasse", TEXT),
    ("bioenergies_biogaz", "Bioénergies - Biogaz", TEXT),
    ("stockage_batterie", " Stockage batterie", TEXT),
    ("destockage_batterie", "Déstockage batterie", TEXT),
    ("eolien_terrestre", "Eolien terrestre", TEXT),
    ("eolien_offshore", "Eolien offshore", TEXT),
]

EXPORT_COLUMNS: list[ExportColumn] = [
    ExportColumn(i + 1, name, label, kind) for i, (name, label, kind) in enumerate(_COLUMNS)
]
EXPORT_NAMES = [c.name for c in EXPORT_COLUMNS]
DOUBLE_COLUMNS = [c.name for c in EXPORT_COLUMNS if c.kind == DOUBLE]
# The text measures: every text column after the four identifier columns.
TEXT_MEASURES = [c.name for c in EXPORT_COLUMNS if c.kind == TEXT and c.position > 4]
LABEL_OF = {c.name: c.label for c in EXPORT_COLUMNS}

# Identifying columns that precede the export columns in the readings table.
ROW_KEYS = ["source_file", "line_no", "zone_id"]

# The seven generation sources reported by the energy-mix views, in stacking order.
SOURCES = ["fioul", "charbon", "gaz", "nucleaire", "eolien", "solaire", "hydraulique"]

# The five commercial exchange links and the counterpart each column names.
EXCHANGES = [
    ("ech_comm_angleterre", "Angleterre"),
    ("ech_comm_espagne", "Espagne"),
    ("ech_comm_italie", "Italie"),
    ("ech_comm_suisse", "Suisse"),
    ("ech_comm_allemagne_belgique", "Allemagne-Belgique"),
]

# Source totals whose technology details are the text columns named
# '<total>_<suffix>'.
DETAIL_FAMILIES = ["fioul", "gaz", "hydraulique", "bioenergies"]


def family_details(family: str) -> list[str]:
    return [n for n in TEXT_MEASURES if n.startswith(family + "_")]


# French month abbreviations, January to December, used as period labels.
MONTH_LABELS = ["Jan", "Fév", "Mar", "Avr", "Mai", "Jun", "Jul", "Aoû", "Sep", "Oct", "Nov", "Déc"]

# Data-status values of the exports, from least to most final.
NATURE_RANKS = [
    ("Données temps réel", 1),
    ("Données consolidées", 2),
    ("Données définitives", 3),
]

# Measures of the real-time stream and the readings column each one fills.
STREAM_MEASURES = [
    ("Consommation", "consommation"),
    ("Nucléaire", "nucleaire"),
    ("Eolien", "eolien"),
    ("Solaire", "solaire"),
    ("Gaz", "gaz"),
    ("Hydraulique", "hydraulique"),
]

# Columns that only appear in exports from 2019 on.
LATE_COLUMNS = ["stockage_batterie", "destockage_batterie", "eolien_terrestre", "eolien_offshore"]
