"""The text corpus operators against plain Python, on small made-up rows with odd cases."""

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (chat_format, decontaminate, language_id, language_model, line_dedup, mixing, simhash_dedup,
                         suffix_dedup, url_filter, vector_search)
from tessera.llm.groups import join_sizes
from tests.llm import plain

# All texts below are made up for the tests.
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [LONG, LONG, f"Start here {LONG} and end", LONG.replace("word30", "other"), None, "", "  \n\t", "one", "a" * 450,
         "é" * 230, "A shared line of good length\nown", " a SHARED line of good length \r\nb", "a shared line of good length",
         f"x\n{LONG}\n{LONG}"]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(0, LONG), (None, LONG), (3, "a shared line of good length")]


@pytest.fixture(scope="module")
def docs(spark):
    # A column whose name an operator uses inside must not disturb it.
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("row_hash", F.lit("x"))


def same(df, wanted, columns):
    assert Counter(tuple(r)[:columns] for r in df.collect()) == Counter(wanted)


def test_simhash_groups(docs):
    found = simhash_dedup.group_near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")), "component_id")
    same(found, plain.simhash_groups(ROWS), 3)


def test_every_close_pair_shares_a_table():
    masks = simhash_dedup.covering_masks(2)
    for a in range(64):
        for b in range(a):
            assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_repeated_strings(docs):
    found = suffix_dedup.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    same(found, plain.repeats(ROWS, 200), 5)


def test_repeats_are_found_in_any_order_of_texts():
    passage = np.random.default_rng(1).bytes(340)
    texts = [passage + b"a" * 12, passage + b"b" * 12, passage[:270] + b"c" * 82]
    for order in permutations(range(3)):
        rows = pa.RecordBatch.from_pydict({"row_id": order, "row_hash": [0] * 3, "start": [0] * 3, "anchor": [7] * 3,
                                           "bytes": [texts[i] for i in order]})
        found = [tuple(r.values()) for b in suffix_dedup._index(200)(iter([rows])) for r in b.to_pylist()]
        assert sorted(found) == [(0, 0, 0, 141), (1, 0, 0, 141), (2, 0, 0, 71)]


def test_run_index_finds_every_repeat():
    rng = np.random.default_rng(2)
    for size in (1, 2, 30):
        texts = [rng.integers(0, 2 + size // 10, rng.integers(1, 60), dtype=np.uint8) for _ in range(size)]
        texts.append(np.zeros(40, np.uint8))  # overlapping repeats within one text
        index = suffix_dedup.RunIndex(texts)
        for length in (1, 3, 8, 13):
            count = Counter(t[i:i + length].tobytes() for t in texts for i in range(len(t) - length + 1))
            wanted = {int(s) + i for s, t in zip(index.starts, texts, strict=False)
                      for i in range(len(t) - length + 1) if count[t[i:i + length].tobytes()] > 1}
            assert {s + i for s, n in zip(*map(np.ndarray.tolist, index.matches(length)), strict=True)
                    for i in range(n - length + 1)} == wanted


def test_rows_of_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(300)] + [(300, None)], "id long, k long").repartition(4)
    sizes = rows.where("k is not null").groupBy("k").count()
    for share in (1, 10, 1000):
        found = join_sizes(rows, sizes, ["k"], "count", share)
        same(found.select("id", "k", "count"), [(i, 1, 200) if i % 3 else (i, i, 1) for i in range(300)], 3)


def test_shared_lines(docs):
    found = line_dedup.drop_repeated_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256))
    same(found, plain.line_dedup(ROWS), 4)


def test_line_runs_hold_each_line_once(spark):
    runs = line_dedup.LineRuns(fanout=3)
    for doc, lines in enumerate([[1, 2], [2, 3], [1, 2, 4], [2, 5], [3, 5]]):
        runs.add(spark.createDataFrame([(doc, x, x) for x in lines], "doc_id long, line_hash long, line_hash_2 long"))
    held = [r["line_hash"] for level in runs.levels for run in level for r in run.collect()]
    assert sorted(held) == [1, 2, 3, 4, 5]
    same(runs.repeated(2).select("line_hash", "documents", "last_doc"), [(1, 2, 2), (2, 4, 3), (3, 2, 4), (5, 2, 4)], 3)


def test_contamination(spark, docs):
    items = [(1, " ".join(f"WORD{i}" for i in range(20, 35))), (2, "one"), (3, None), (4, "not in any text at all")]
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["row_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"]))) for r in
           found.withColumn("n_hit", decontaminate.covered("spans")).collect()}
    wanted = plain.contamination(ROWS, items)
    assert {(-1 if d is None else d, n, hit) for d, n, hit, *_ in wanted} == {x[:3] for x in got}
    assert {x[3] for x in got} == {(), (1,), (2,)}


def test_url_rules(spark):
    rules = [*url_filter.RULES, ("block", "a.b.org/x")]
    urls = ["http://A.B.org/xyz?q", "https://www.example.net/en/1", "http://x.net", "http://x.net/#a", "net/", None, "", "http://org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    same(url_filter.judge(pages, rules), [(i, *plain.url_verdict(u, rules)) for i, u in enumerate(urls)], 5)


def test_cascade_follows_the_list_and_not_the_universe(spark):
    listed = spark.range(0, 5000, 50).select(F.concat(F.lit("key"), "id").alias("key"))
    words = []
    for size in (10_000, 300_000):
        keys = spark.range(size).select(F.concat(F.lit("key"), "id").alias("key"))
        cascade = url_filter.build_cascade(keys, listed)
        assert len(cascade.filters) > 1
        assert same_keys(keys.where(cascade.holds(F.col("key"))), listed)
        words.append(sum(len(f.words) for f in cascade.filters))
    assert words[1] < 2 * words[0]


def same_keys(a, b):
    return sorted(a.toPandas()["key"]) == sorted(b.toPandas()["key"])


def test_many_rules(spark):
    rules = [("block" if i % 2 else "allow", f"host{i}.org/") for i in range(50_000)]
    pages = spark.createDataFrame([(i, f"https://www.host{i}.org/x") for i in range(0, 60_000, 7)], "page_id long, url string")
    found = url_filter.judge(pages, rules, default="none").select("page_id", "verdict").collect()
    assert all(v == (rules[p][0] if p < len(rules) else "none") for p, v in found)


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "hi <|im_end|>\\ \\<|im_start|>"), (1, 1, "assistant", None), (1, 2, "user", "again"),
             (1, 3, "assistant", "<\\|im_end|>é"), (2, 0, "assistant", "first"), (None, 0, None, "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat_format.summarize(chat_format.format_conversations(rows)).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in found} == {
        c: plain.conversation([t[2:] for t in turns if t[0] == c]) for c in (1, 2, None)}
    assert {r["conv_id"]: r["valid"] for r in found} == {1: True, 2: False, None: False}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 40), ("a", "b", None)[i % 3]) for i in range(600)] + [(None, None, "c")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == 601 and (found["taken"] <= 2 * found["size"]).all() and (found["taken"] >= 0).all()
    by = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by["taken"] - by["target"]).abs().max() <= 2 * mixing.BLOCK_WORDS
    assert by["target"].sum() == pytest.approx(1.5 * found["size"].sum())


def test_nearest_vectors(spark):
    vectors = [(i, [float(i % 7 - 3), float(i % 5), 1.0]) for i in range(40)] + [(90, None), (91, [0.0] * 3), (92, [float("nan"), 1.0, 1.0])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = vector_search.nearest(rows.where("vec_id = 6"), rows, k=3,
                                  hashing=vector_search.Hashing(width=50.0)).orderBy("rank").collect()
    scores = sorted((-sum(a * b for a, b in zip(vectors[6][1], v, strict=True)), i) for i, v in vectors[:40] if i != 6)
    assert [(-r["score"], r["vec_id"]) for r in found] == scores[:3]


def test_every_query_gets_its_neighbours(spark):
    values = np.random.default_rng(3).standard_normal((300, 8)).astype(np.float32)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    values[0] *= 1000  # one long vector must not hide the others
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(rows.where("vec_id % 5 = 1"), rows).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 60
    near = values @ values.T
    np.fill_diagonal(near, -np.inf)
    best = np.argsort(-near, axis=1)[:, :20]
    assert np.mean([v in best[q] for q, v in zip(found["query_id"], found["vec_id"], strict=True)]) > 0.9
    few = rows.where("vec_id between 1 and 15")
    found = vector_search.nearest(few, few, hashing=vector_search.Hashing(width=0.1)).toPandas()
    assert len(found) == 15 * 14 and not found.duplicated(["query_id", "vec_id"]).any()


def test_languages(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([("the dog",), ("die Hund",), ("123 !",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(language_id.predict(spark, model)["lang"]).collect()] == ["en", "de", "und", "und", "und"]


def test_pipeline_sets_the_language_of_the_text(spark):
    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 10 + [("the dog and the cat", None), ("der Hund", "en"), ("1", "en")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in kept.where("doc_id >= 20").collect()} == {20: "en", 21: "de"}


def test_language_model_base_and_gain(spark):
    rows = [(i, ("red green blue " if i % 2 else "uno dos tres ") * 40) for i in range(60)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 50")
    counts = language_model.count_tokens(training)
    found = language_model.score_texts(docs, language_model.fit(training, counts), counts).where("doc_id >= 50").toPandas()
    assert (found["train_tokens"] == 50 * 121).all()
    assert found.set_index("doc_id").loc[99, "n_tokens"] == 1
    assert found["score"].sum() > found["base_score"].sum()


def test_base_scores_and_independence_of_neighbours(spark):
    texts = [*TEXTS, *["q", LONG, "x q"] * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    training = docs.where("doc_id % 3 <> 1")
    counts = language_model.count_tokens(training)
    found = language_model.score_texts(docs, language_model.fit(training, counts), counts).collect()
    wanted = plain.base_scores(list(enumerate(texts)), lambda i: i % 3 != 1)
    scores = {}
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert tuple(row)[1:4] == wanted[row["doc_id"]][:3]
        assert row["base_score"] == pytest.approx(wanted[row["doc_id"]][3])
        assert scores.setdefault(text, row["score"]) == pytest.approx(row["score"])


@pytest.mark.parametrize("operator", [simhash_dedup.group_near_duplicates, suffix_dedup.remove_repeats,
                                      line_dedup.drop_repeated_lines])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_language_evidence_equals_counting_ngrams(spark):
    learned = {"en": "the cat and the dog", "de": "der Hund und die Katze", "fr": "le chat et le chien"}
    model = language_id.train(spark.createDataFrame([(t, lang) for lang, t in learned.items()], "text string, lang string"))
    texts = ["The dog", "die\tKatze", "le chien et la Katze", "et", "the cat and the dog " * 9]

    def ngrams(text):
        data = text.replace("\t", " ").lower()
        return [data[i:i + n] for n in (2, 3, 4) for i in range(len(data) - n + 1)]

    counts = {lang: Counter(ngrams(t)) for lang, t in learned.items()}
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", language_id.predict(spark, model).alias("p"))
    for text, (lang, score) in found.collect():
        grams = ngrams(text)
        evidence = {k: sum(np.log((c[g] + 0.5) / (c.total() + 0.5 * model.buckets)) for g in grams) * min(len(grams), 50) / len(grams)
                    for k, c in counts.items()}
        best = max(evidence, key=evidence.get)
        assert lang == best
        assert score == pytest.approx(1 / sum(np.exp(e - evidence[best]) for e in evidence.values()), rel=1e-4)
