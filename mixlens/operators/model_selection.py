"""Choosing a consumption model by cross-validation over years.

Every model predicts consumption from the zone and the calendar alone. The
years are dealt into folds; each model learns from the other folds' readings
and is tested on the fold's own, so it always predicts years it has not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.operators.forecast import consumption_pipeline

FOLDS = 4


class Fitted(Protocol):
    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a column ``prediction``, never NULL."""

    def save(self, path: str) -> None: ...


class Model(Protocol):
    name: str
    kind: str
    settings: dict

    def fit(self, rows: DataFrame) -> Fitted: ...


@dataclass(frozen=True)
class MeanTables:
    """Mean consumption by ever fewer keys; a row takes the first mean that was learnt for its keys."""

    levels: list[tuple[tuple[str, ...], DataFrame]]
    overall: float

    def predict(self, rows: DataFrame) -> DataFrame:
        for k, (keys, means) in enumerate(self.levels):
            rows = rows.join(means.withColumnRenamed("mean", f"mean_{k}"), list(keys), "left")
        return rows.withColumn("prediction", F.coalesce(*[f"mean_{k}" for k in range(len(self.levels))], F.lit(self.overall)))

    def save(self, path: str) -> None:
        for keys, means in self.levels:
            means.write.parquet(f"{path}/{'-'.join(keys)}")
        spark = self.levels[0][1].sparkSession
        spark.createDataFrame([(self.overall,)], "mean double").write.parquet(f"{path}/overall")


@dataclass(frozen=True)
class MeanModel:
    """Predicts the mean consumption of training rows that share the given keys, the most detailed ones first."""

    name: str
    levels: tuple[tuple[str, ...], ...]
    least: int = 1
    kind: str = "table of means"

    @property
    def settings(self) -> dict:
        return {"keys": [list(keys) for keys in self.levels], "least_readings": self.least}

    def fit(self, rows: DataFrame) -> MeanTables:
        tables = [(keys, rows.groupBy(*keys).agg(F.avg("consommation").alias("mean"), F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") >= self.least).drop("n")) for keys in self.levels]
        return MeanTables(tables, rows.agg(F.avg("consommation")).first()[0])


@dataclass(frozen=True)
class FittedPipeline:
    pipeline: object

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(rows).withColumn("prediction", F.sinh("prediction"))

    def save(self, path: str) -> None:
        self.pipeline.write().save(path)


@dataclass(frozen=True)
class LogLinearModel:
    """Least squares on asinh(consumption) with effects of zone, time of day, month, weekday, kind and region."""

    name: str = "log_linear"
    kind: str = "linear regression"

    @property
    def settings(self) -> dict:
        regression = consumption_pipeline().getStages()[-1]
        return {"regularisation": regression.getRegParam(), "max_iterations": regression.getMaxIter(), "label": "asinh"}

    def fit(self, rows: DataFrame) -> FittedPipeline:
        return FittedPipeline(consumption_pipeline().fit(rows))


MODELS: tuple[Model, ...] = (
    MeanModel("zone_mean", (("zone_id",),)),
    MeanModel("calendar_profile", (("zone_id", "month_key", "slot_key"), ("zone_id", "slot_key"), ("zone_id",)), least=3),
    LogLinearModel(),
)


def cross_validate(features: DataFrame, models: Sequence[Model] = MODELS, folds: int = FOLDS) -> list[dict]:
    """Error of each model on each fold that has test and training rows: model, fold, n, mae, rmse, r2, selected.

    ``features`` is what ``model_features`` returns, stored. The model of least
    mean absolute error over all test rows is selected. All folds of all
    models are scored in one job.
    """
    rows = features.withColumn("fold", F.pmod(F.year("date"), F.lit(folds)))
    present = [r["fold"] for r in rows.select("fold").distinct().collect()]
    scored = [model.fit(rows.filter(F.col("fold") != fold)).predict(rows.filter(F.col("fold") == fold))
              .select(F.lit(model.name).alias("model"), "fold", "consommation", "prediction")
              for fold in present for model in models] if len(present) > 1 else []
    if not scored:
        return []
    error = F.col("prediction") - F.col("consommation")
    spread = F.var_pop("consommation") * F.count(F.lit(1))
    found = [r.asDict() for r in reduce(DataFrame.unionAll, scored).groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(spread != 0, 1 - F.sum(error * error) / spread).alias("r2")).collect()]
    total = {model.name: sum(r["n"] * r["mae"] for r in found if r["model"] == model.name) for model in models}
    best = min(total, key=total.get)
    return [{**r, "selected": r["model"] == best} for r in sorted(found, key=lambda r: (r["model"], r["fold"]))]


def model_card(model: Model, results: list[dict]) -> str:
    """A YAML document of a model: its type, hyperparameters and performance on each fold."""
    own = [r for r in results if r["model"] == model.name]
    n = sum(r["n"] for r in own)
    return yaml.safe_dump({
        "name": model.name, "type": model.kind, "hyperparameters": model.settings, "selected": any(r["selected"] for r in own),
        "performance": {"mean_absolute_error": sum(r["n"] * r["mae"] for r in own) / n if n else None,
                        "folds": [{k: r[k] for k in ("fold", "n", "mae", "rmse", "r2")} for r in own]},
    }, sort_keys=False, allow_unicode=True)
