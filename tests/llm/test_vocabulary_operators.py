"""Tokens, phrases and spelling variants against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from mixlens.llm import pair_bpe, phrases, spelling

LOWER = {k: k + 32 for k in range(65, 91)}


@pytest.fixture(scope="module")
def vocabulary():
    return pair_bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pair_bpe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], pair_bpe.VOCABULARY_FILE))


def odd_texts():
    rng = random.Random(9)
    return ["", " ", "aaa", "a" * 3001, "ab" * 2000, " " * 500, "<|endoftext|>", "x<|endoftext|> <|endoftext|>y <|endof", "it's IT'S",
            *("".join(rng.choices("aeinorst  \n\t'1234567.,é中🙂\x1c\xa0\x85<|endoftext|>", k=rng.randint(0, 90))) for _ in range(400)),
            *("".join(chr(rng.choice([rng.randrange(0x3000), rng.randrange(0xE000, 0x30000)])) for _ in range(30)) for _ in range(200))]


def test_encoding_matches_the_tokenizers_library(vocabulary, library, monkeypatch):
    coder, texts = pair_bpe.PairIndexBpe(vocabulary), odd_texts()
    monkeypatch.setattr(pair_bpe, "MAX_KNOWN", 500)     # so that the table of pieces is also emptied
    for k in range(0, len(texts), 100):
        for text, ids in zip(texts[k:k + 100], coder.encode(texts[k:k + 100])):
            expected = library.encode(text, add_special_tokens=False).ids
            assert ids.tolist() == expected
            assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_token_frames(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(pair_bpe, "BLOCK_ROWS", 7)
    texts = [None, "same", "same", "long words " * 20_000, *odd_texts()[:40]]
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = sorted((r.doc_id, r.ids, r.decoded) for r in pair_bpe.encode_and_decode(docs.repartition(3), vocabulary).collect())
    expected = sorted((k // 2, library.encode(t or "", add_special_tokens=False).ids, t or "") for k, t in enumerate(texts))
    assert found == expected
    assert pair_bpe.encode_and_decode(docs.limit(0), vocabulary).count() == 0


def test_merges_out_of_order_are_refused(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text('{"model": {"vocab": {"a": 0, "b": 1, "ab": 2, "aba": 3}, "merges": [["ab", "a"], ["a", "b"]]}}')
    with pytest.raises(ValueError):
        pair_bpe.load_vocabulary(str(path))


@pytest.fixture(scope="module")
def tagged(spark):
    """Made-up texts in three languages, one of them null, with repeated passages, punctuation and odd rows."""
    rng = random.Random(4)
    word = lambda: f"{'Ab' if rng.random() < .1 else 'ab'}{int(rng.paretovariate(0.7)) % 60}"
    passage = " ".join(word() for _ in range(70))
    rows = [("en", None), ("en", ""), (None, " \t"), ("en", "one"), ("en", ". , ;"), ("de", "é中🙂 é中🙂 é中🙂")]
    for k in range(300):
        words = [word() + rng.choice(["", "", "", "", ",", ".", "\n", "\t", "  "]) for _ in range(rng.randint(1, 80))]
        rows.append(((None, "en", "de")[k % 3], " ".join(words)))
    rows += [("en", f"{word()} {passage} {word()}") for _ in range(30)] + [("en", "la " * 5000), rows[9], rows[9]]
    frame = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, chunk string")
    return rows, frame.repartition(4)


def best_phrases(rows, least, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                count.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= found[(p[0], *p[i:j])]}
    scored = {}
    for (lang, *words), a in found.items():
        if (lang, *words) not in inside:
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((1000 * a * total[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, text.decode(), -a, left, right, total[lang], -score) for lang, own in scored.items()
                  for rank, (score, a, text, left, right) in enumerate(sorted(own)[:top], 1))


@pytest.mark.parametrize("least,top", [(5, 10_000), (30, 20)])
def test_phrases_match_all_counts(tagged, least, top):
    rows, docs = tagged
    found = phrases.top_phrases(phrases.scored_phrases(*phrases.frequent_phrases(docs, least)), top).collect()
    expected = best_phrases(rows, least, top)
    assert sorted(map(tuple, found)) == expected and len({r[0] for r in expected}) == 3


def test_repeated_passages_are_parsed_once(tagged):
    rows, docs = tagged
    parse = phrases.dictionary(docs).collect()
    repeated = [r for r in parse if r.n >= 30 and len(r.chunk.split()) > 5]
    assert repeated   # the chunks inside the passage that 30 texts share
    assert len({(r.lang, r.chunk, r.last) for r in parse}) == len(parse)
    assert phrases.top_phrases(phrases.scored_phrases(*phrases.frequent_phrases(docs.limit(0)))).count() == 0


def test_scores_pass_64_bits(spark):
    big = 3_000_000_000_000
    counted = spark.createDataFrame([("en", ["a"], big), ("en", ["b"], big - 1), ("en", ["a", "b"], big - 2)],
                                    "lang string, words array<string>, n long")
    total = spark.createDataFrame([("en", 10 * big)], "lang string, total long")
    row = phrases.scored_phrases(counted, total).first()
    assert row.score == 1000 * (big - 2) * 10 * big // (big * (big - 1))


def edits(a, b):
    """Whether the two differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.fixture(scope="module")
def misspelt():
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdé", k=rng.randint(5, 9))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "x" * 300]
    def variant(w):
        k, kind = rng.randrange(len(w)), rng.random()
        return w if kind < .8 else w[:k] + w[k + 1:] if kind < .87 else w[:k] + rng.choice("abé") + w[k + (kind < .94):]
    texts = [" ".join(variant(rng.choice(stems)) + rng.choice(["", "", "1", ",", "Ω"]) for _ in range(200)) for _ in range(150)]
    return [None, "", "É é", "ABCDEF abcdef " * 40, *texts, texts[0], texts[0]]


@pytest.mark.parametrize("sizes", [{}, {"GROUP": 20, "BLOCK": 8, "TOGETHER": 3}])
def test_spelling_groups_match_all_pairs(spark, misspelt, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(spelling, name, value)
    count = Counter()
    for k, text in enumerate(misspelt):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{k}:{run}".encode())
            at = h % len(run)
            count[run if h % 199 else run[:at] + run[at + 1:]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-count[v], v) for v in count if edits(w, v)) for w in count}
    form = {w: v[0][1] if v and -v[0][0] >= 5 * count[w] else None for w, v in near.items()}
    def root(w):
        return root(form[w]) if form[w] else w
    expected = {w: (form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(misspelt)], "doc_id long, text string, word int").repartition(3)
    words = spelling.saved(spelling.word_counts(docs), "words")
    assert {r.word: tuple(r)[1:] for r in spelling.group_variants(words).collect()} == expected
    assert sum(f is not None for f in form.values()) > 20
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_near_words_by_one_edit_only():
    index = spelling.PositionIndex(["abcdef", "abcdeg", "abcdefg", "bcdef", "xabcdef", "abdcef", "fedcba"])
    letters, _ = spelling.code_points(["abcdef"])
    found = np.unpackbits(index.near(letters[None]).view(np.uint8), bitorder="little")
    assert np.flatnonzero(found).tolist() == [1, 2, 3, 4]


def test_digests_of_the_token_job(spark, tmp_path, library):
    spark.createDataFrame([(1, "made up"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in pair_bpe.tokenize_documents(spark, str(tmp_path)).collect()}
    ids = library.encode("made up", add_special_tokens=False).ids
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1]) == (1, len(ids), digest(",".join(map(str, ids))), digest("made up"))
    assert tuple(rows[2]) == (2, 0, digest(""), digest(""))
