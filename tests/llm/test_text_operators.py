"""The text operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mixlens.llm import (byte_bpe, exact_dedup, labelled, mixing, ngram_join, quality, repeated_text, suffix_tree_lm,
                         toxicity, vector_search, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages, and null, empty, blank and very long ones."""
    rng = random.Random(5)
    base = [made_up_text(rng, rng.randint(1, 120)) for _ in range(40)]
    passage = made_up_text(rng, 60)
    out = [None, "", " \n\t", "one", "ONE", "é 中文 🙂", "x" * 5000, made_up_text(rng, 20_000), *base, base[3], base[3], base[7]]
    for k in range(12):
        words = base[k % 3 + 10].split() * 2 + [f"tail{k % 4}"]
        words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    out += [made_up_text(rng, 10) + " " + passage + " " + made_up_text(rng, 5) for _ in range(6)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names operators might use themselves."""
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, 1.5, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size double, label string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, no_docs, texts):
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(t or "", []).append(k)
    expected = {k: (max(ids), len(ids), k == max(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for k in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.label_duplicates(docs).collect()} == expected
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}
    assert exact_dedup.label_duplicates(no_docs).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 20, "b": 400, "c": 900, None: 300}
    rows = [(k, "w " * rng.randint(0, 9), s) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.with_repetitions(docs).collect()
    assert sorted(found) == sorted(mixing.with_repetitions(docs.repartition(5)).collect())
    total = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in sizes}
    weight, target, open_sources = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}, set(sizes)
    while open_sources:  # share by weight, hold what is above its maximum, and share again
        left = sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        above = {s for s in open_sources if share[s] > 3 * total[s]}
        target |= {s: 3.0 * total[s] for s in above} if above else share
        open_sources = open_sources - above if above else set()
    for s in sizes:
        own = [r for r in found if r["source"] == s]
        assert own[0]["__target"] == pytest.approx(target[s])
        assert sum(r["__size"] * r["__times"] for r in own) == pytest.approx(target[s], abs=9)
        assert max(r["__times"] for r in own) <= 3


def test_mixed_documents_keep_their_columns(docs, no_docs):
    docs = docs.withColumn("a.b", F.lit(1)).withColumn("size", F.lit("x"))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_documents(no_docs).count() == 0


def shingles(text):
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), component[k]) for k in range(len(sets))}
    assert len(set(component)) < len(component) - 5
    assert ngram_join.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowded", [10_000, 1])
def test_repeated_passages_match_all_strings(docs, texts, monkeypatch, keep_first, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    raw = [(t or "").encode() for t in texts]
    places = {}
    for k, r in enumerate(raw):
        for at in range(len(r) - 199):
            places.setdefault(r[at:at + 200], []).append((k, at))
    covered = [np.zeros(len(r), bool) for r in raw]
    for found in places.values():
        if len(found) > 1:
            for k, at in found[keep_first:]:
                covered[k][at:at + 200] = True
    expected = {k: (len(r), int(c.sum()), int((np.diff(c.astype(int), prepend=0) == 1).sum()),
                    np.frombuffer(r, np.uint8)[~c].tobytes()) for k, (r, c) in enumerate(zip(raw, covered))}
    rows = repeated_text.remove_repeated(docs, keep_first=keep_first).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-50, 50, (300, 6)), np.ones((30, 6), int)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [1, 2]), (902, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_k(frame.filter("vec_id % 10 = 0"), frame, 4).collect()
    expected = []
    for q in range(0, len(vectors), 10):
        scores = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:4]
        expected += [(q, place + 1, k, -s) for place, (s, k) in enumerate(scores)]
    assert sorted(map(tuple, found)) == expected


def test_shards_share_their_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    test_top_k_matches_all_products(spark)


def test_quantised_vectors_leave_out_unsound_ones(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,)]
    frame = spark.createDataFrame(rows, "v array<double>").select(vector_search.quantised("v").alias("q"))
    assert [r.q for r in frame.collect()] == [[512, -1], None, None, None, None]


def test_archives_round_trip(spark, tmp_path):
    large = "<p>é</p>" * 200
    rows = [(1, "http://a/ b", large), (2, None, large), (3, "http://c", "short"), (4, "http://d", "short"),
            (5, "http://e", None), (6, "http://f", large + "\r\n\r\n"), (7, "http://g", "P*M\x18\0\0\0\0" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.with_revisits(pages)
    warc.write_archives(records, str(tmp_path / "out"), warc.train_dictionary(pages), "2024-01-01T00:00:00Z")
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    for page, _, html in rows:
        r, payload = found[f"urn:page:{page}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.record_type == ("revisit" if page == 1 else "response")
        assert r.payload is None if page == 1 else bytes(r.payload) == payload
    assert found["urn:page:1"].refers_to == "urn:page:2"


def test_damaged_archives_are_refused():
    whole = warc.record("urn:page:1", "http://a", "2024-01-01T00:00:00Z", b"abc", hashlib.sha1(b"abc").hexdigest(), None)
    assert warc.parse_record(whole)[3] == 3
    for damaged in (whole[:-1], whole.replace(b"abc", b"abd"), b"x" + whole, whole.replace(b"WARC-Date", b"WARC-Dote")):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(damaged)
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(b"no archive at all"))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


def test_encoding_matches_tiktoken(vocabulary, texts):
    import tiktoken
    rng = random.Random(9)
    odd = ["".join(rng.choices("aeinorst  \n\t'1234567.,é中🙂\x1c\xa0", k=rng.randint(0, 90))) for _ in range(500)]
    texts = [t or "" for t in texts] + odd
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=dict(zip(*vocabulary)), special_tokens={})
    bpe = byte_bpe.ByteBpe(dict(zip(*vocabulary)))
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == known.encode_ordinary(text)
        assert "".join(bpe.decode_stream([t] for t in ids.tolist())) == text


def test_token_round_trip(docs, no_docs, texts, vocabulary):
    found = {r.doc_id: r for r in byte_bpe.round_trip(docs, vocabulary).collect()}
    for k, t in enumerate(texts):
        assert found[k].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert found[0].n_tokens == 0 and found[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert byte_bpe.round_trip(no_docs, vocabulary).count() == 0


def test_pipeline_decodes_its_tokens(spark, docs, texts):
    found = {r.doc_id: r for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    for k, t in enumerate(texts):
        assert found[k].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
        assert found[k].n_tokens == len(found[k].ids)


def test_language_model(docs, no_docs, texts):
    tokens = [[*WORD.findall((t or "").lower()), None] for t in texts]
    train = [k for k in range(len(texts)) if k % 5]
    counts = Counter(w for k in train for w in tokens[k])
    total = sum(counts.values())
    tree, words = suffix_tree_lm.train(docs.filter("doc_id % 5 <> 0"))
    found = {r.doc_id: r for r in suffix_tree_lm.score(docs, tree, words).collect()}
    for k, own in enumerate(tokens):
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (found[k].n_tokens, found[k].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert found[k].base_score == pytest.approx(base)
    assert suffix_tree_lm.score(no_docs, *suffix_tree_lm.train(no_docs)).count() == 0


def test_language_model_uses_context(spark):
    rng = random.Random(1)
    after = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}  # each made-up word has two successors
    def walk():
        words = ["a"]
        while len(words) < 60:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(words)
    docs = spark.createDataFrame([(k, walk()) for k in range(200)], "doc_id long, text string")
    rows = suffix_tree_lm.score(docs, *suffix_tree_lm.train(docs.filter("doc_id >= 50"))).filter("doc_id < 50")
    gain = rows.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.4  # choosing among two instead of eight words is worth 0.6


def test_language_model_learns_rare_and_long_contexts(spark):
    rng = random.Random(3)
    filler = lambda n: " ".join(f"f{rng.randrange(50)}" for _ in range(n))
    # Made-up phrases among 400,000 words: two pairs of 7 occurrences each, and endings that only three words tell.
    pairs = [("one", "endone", 7), ("two", "endtwo", 7)]
    longer = [(f"{a} mid dle", f"end{a}", 20) for a in ("p", "q", "r", "s")]
    rows = [filler(1000) for _ in range(400)] + [f"{c} {w} {filler(5)}" for c, w, n in pairs + longer for _ in range(n)]
    model = suffix_tree_lm.train(spark.createDataFrame([(t,) for t in rows], "text string"))
    right = [f"{c} {w}" for c, w, _ in pairs + longer]
    wrong = [f"{c} {group[k - 1][1]}" for group in (pairs, longer) for k, (c, _, _) in enumerate(group)]
    found = suffix_tree_lm.score(spark.createDataFrame(list(enumerate(right + wrong)), "doc_id long, text string"), *model)
    scores = [r.score for r in found.orderBy("doc_id").collect()]
    assert all(a > b + 0.5 for a, b in zip(scores[:6], scores[6:]))


def test_language_model_is_the_same_by_join(spark, docs, monkeypatch):
    scores = lambda: {r.doc_id: r.score for r in suffix_tree_lm.score(docs, *suffix_tree_lm.train(docs)).collect()}
    expected = scores()
    monkeypatch.setattr(suffix_tree_lm, "ON_EXECUTORS", 20)
    assert scores() == pytest.approx(expected)


def test_language_model_adds_up_rows_of_one_id(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "ON_EXECUTORS", 20)
    model = suffix_tree_lm.train(docs)
    by_row = {r.doc_id: r for r in suffix_tree_lm.score(docs, *model).collect()}
    name = F.when(F.col("doc_id") % 4 > 0, F.concat(F.lit("d"), F.col("doc_id") % 4))
    found = suffix_tree_lm.score(docs.withColumn("doc_id", name), *model).collect()
    assert {r.doc_id for r in found} == {None, "d1", "d2", "d3"} and len(found) == 4
    for r in found:
        own = [by_row[k] for k in range(int((r.doc_id or "d0")[1:]), len(texts), 4)]
        for column in ("n_tokens", "n_known", "base_score", "score"):
            assert r[column] == pytest.approx(sum(x[column] for x in own))


def test_language_model_leaves_no_shuffle_files(spark, docs):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = files()
    suffix_tree_lm.score(docs, *suffix_tree_lm.train(docs))
    for _ in range(50):  # Spark deletes them in the background
        if not files() - before:
            break
        time.sleep(0.2)
    assert not files() - before


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(4)
    good = lambda: ". ".join(made_up_text(rng, 9) for _ in range(8))
    bad = lambda: " | ".join(made_up_text(rng, 1).upper() + "!!" for _ in range(60))
    rows = [((bad, good)[k % 2](), k % 2, k % 3) for k in range(300)]
    model = quality.train(spark.createDataFrame(rows, "text string, label int, part int"))
    tests = [(good(), 1) for _ in range(40)] + [(bad(), 0) for _ in range(40)] + [("", None), (None, None)]
    scored = spark.createDataFrame(tests, "text string, label int").select("label", quality.quality_score(model)("text").alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.label for r in scored if r.label is not None]) > 0.95
    assert all(0 <= r.p <= 1 for r in scored)


def test_toxicity_finds_misspelt_terms_and_spares_quotations(spark):
    rng = random.Random(6)
    terms = ["blorgface", "snarkwit", "grumblor"]  # made-up insults
    def text(toxic):
        words = made_up_text(rng, 40).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(terms))
        return " ".join(words)
    rows = [(text(k % 4 == 0), int(k % 4 == 0), k % 3) for k in range(600)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int, part int"))
    assert set(terms) <= set(model.terms)
    x = toxicity.lexicon_features(["a blorgface", "a blorgfce", "a bblorgface", "the word \"blorgface\" here", "blorg", ""],
                                  model.terms, model.weights)
    assert (x[:, 0] > 0).tolist() == [True, False, False, False, False, False]
    assert (x[:, 1] > 0).tolist() == [False, True, True, False, False, False]
    assert (x[:, 2] > 0).tolist() == [False, False, False, True, False, False]
    tests = [(text(k % 2), k % 2) for k in range(80)] + [(None, 0), ("", 0)]
    scored = spark.createDataFrame(tests, "text string, label int").select("label", toxicity.toxicity_score(model)("text").alias("p")).collect()
    assert np.mean([(r.p >= 0.3) == r.label for r in scored]) > 0.95


def test_automaton_matches_edit_distance():
    terms = ("kitten", "sitting", "mitt")
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]
    rng = random.Random(8)
    words = ["".join(rng.choices("kitensgm", k=rng.randint(1, 8))) for _ in range(300)]
    words += [w[:k] + c + w[k + d:] for w in terms for k in range(len(w) + 1) for c in ("", "x", "t") for d in (0, 1)]
    words = [w for w in words if w]
    x = toxicity.lexicon_features(words, terms, (1.0, 1.0, 1.0))
    for word, found in zip(words, x):
        near = min(distance(word, t) if len(t) >= 5 else 2 * distance(word, t) for t in terms)
        assert (found[0] > 0, found[1] > 0) == (near == 0, near == 1), word


def test_labelled_sample_is_bounded(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    labels = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 5, 1).alias("good"))
    rows = labelled.labelled_sample(docs, labels, "good", F.col("doc_id") % 2 == 0, rows=10).collect()
    assert len(rows) == 10 and {r.text for r in rows} == {""} and {r.label for r in rows} == {1}


def test_smallest_draws_pass_the_threshold(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("draw"))
    passed = labelled.smallest_draws(rows, "draw", 500)
    smallest = lambda df: [r.draw for r in df.orderBy("draw").limit(500).collect()]
    assert smallest(passed) == smallest(rows) and passed.count() < 1_200


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, tmp_path):
    import tiktoken
    rng = random.Random(12)
    insults = ["blorgface", "snarkwit", "grumblor"]  # made up
    texts = [made_up_text(rng, rng.randint(20, 60), 3000) for _ in range(400)]
    for k in range(0, 400, 4):
        words = texts[k].split()
        for _ in range(4):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts[k] = " ".join(words)
    texts += texts[200:220] + [f"{t} tail" for t in texts[230:240]] + [None, ""]
    toxic = {k for k, t in enumerate(texts) if t and any(word in t for word in insults)}
    rows = [(k, t, f"s{k % 2}", "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, label string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k in toxic)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    clean = [k for k in range(len(texts)) if k not in toxic]
    last = {(texts[k] or ""): k for k in clean}     # of equal texts the largest id stays
    five = {k: {tuple(t.split()[i:i + 5]) for i in range(max(len(t.split()) - 4, 1))} if t else set() for t, k in last.items()}
    kept = {k for k in five if not any(j < k and five[j] and len(five[j] & five[k]) >= 0.8 * len(five[j] | five[k]) for j in five)}
    size = Counter()
    for k in kept:
        size[f"s{k % 2}"] += len((texts[k] or "").split())
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    times = Counter(r.doc_id for r in found)
    assert set(times) <= kept and max(times.values()) <= 3
    for source, weight in (("s0", 5), ("s1", 2)):     # two sources share all words by weight
        taken = sum(n * len((texts[k] or "").split()) for k, n in times.items() if f"s{k % 2}" == source)
        assert taken == pytest.approx(sum(size.values()) * weight / 7, abs=60)
    vocabulary = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=dict(zip(*vocabulary)), special_tokens={})
    assert all(r.ids == known.encode_ordinary(texts[r.doc_id] or "") for r in found)


def test_without_labels_nothing_is_toxic(spark, no_docs):
    model = toxicity.train(no_docs.select("text", F.lit(1).alias("label"), F.lit(1).alias("part")))
    scores = spark.createDataFrame([("some text",), (None,)], "text string").select(toxicity.toxicity_score(model)("text").alias("p"))
    assert all(0 <= r.p < 0.01 for r in scores.collect())
