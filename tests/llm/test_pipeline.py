"""Every stage of the corpus pipeline, and all in a row, on documents made up for the test."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

SHARED = "This line stands in several texts"
LEAK = " ".join(f"answer{i}" for i in range(10))
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def own_words(seed):
    return " ".join("".join(chr(97 + c) for c in word) for word in np.random.default_rng(seed).integers(0, 26, (14, 6)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {i: own_words(i) for i in range(20)}
    texts |= {20: texts[5], 21: "123 !", 22: None, 23: SHARED, 27: f"{own_words(27)} {LEAK.upper()} {own_words(28)}"}
    texts |= {i: f"{SHARED}\n{own_words(i)}" for i in (24, 25, 26)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", ("web", "books", None)[i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, f"{LEAK} end"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return {r["doc_id"]: r["text"] for r in found.collect()}


def test_texts_without_a_language_go(spark, docs, folder):
    assert set(range(28)) - set(kept(pipeline.keep_known_languages, spark, docs, folder)) == {21, 22}


def test_shared_lines_go(spark, docs, folder):
    found = kept(pipeline.drop_repeated_lines, spark, docs, folder)
    assert set(range(28)) - set(found) == {23}
    assert [i for i, t in found.items() if SHARED in (t or "")] == [26]
    assert found[24] == own_words(24) and found[3] == own_words(3)


def test_one_of_each_group_stays(spark, docs, folder):
    found = kept(pipeline.drop_near_duplicates, spark, docs.where("doc_id < 21"), folder)
    assert len(found) == 20 and set(range(21)) - set(found) < {5, 20}


def test_benchmark_leaks_go(spark, docs, folder):
    assert set(range(28)) - set(kept(pipeline.drop_benchmark_leaks, spark, docs, folder)) == {27}


def test_whole_pipeline(spark, folder):
    found = {r["doc_id"]: r for r in pipeline.run(spark, folder).collect()}
    assert set(found) | {5, 20} == {*range(21), 24, 25, 26} and len(found) == 23
    assert found[24]["size"] == 14 and found[26]["size"] == 20
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found.values())


def test_stages_take_an_empty_table(spark, docs, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
