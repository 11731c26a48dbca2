"""The stages of the corpus pipeline, one by one and together. All texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from cartwheel.llm import pieces
from cartwheel.llm.queries import merge_model

SCHEMA = "doc_id long, text string, lang string, source string, turn string"
WORDS = {"aa": ["the", "thing", "with", "other", "weather"], "bb": ["être", "leur", "garçon", "vous", "où"]}


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two languages, some without a label, with one near copy and texts that have no letter."""
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(WORDS[k], 60)), k if i % 5 else None, f"s{i % 3}", "x") for i, k in enumerate(["aa", "bb"] * 20)]
    rows += [(100, rows[7][1] + " more", "bb", "s1", None), (101, None, "aa", "s0", None), (102, "", None, None, None),
             (103, "12 !?", "aa", "s2", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_language_fills_gaps_and_drops_texts_without_letters(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "ab"[i % 2] * 2 for i in range(40)} | {100: "bb"}
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1  # each text is read once


def test_without_labels_all_texts_with_letters_stay(spark, docs):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.keep_known_languages(spark, bare, "").count() == 41


def test_one_of_each_group_stays(spark, docs):
    kept = {r.doc_id for r in pipeline.drop_near_duplicates(spark, docs.filter("doc_id <= 100"), "").collect()}
    assert kept == set(range(40))


def test_mix_numbers_repetitions(spark, docs):
    mixed = pipeline.mix_by_source(spark, docs, "")
    assert sorted(mixed.columns) == sorted(docs.columns)
    turns = {}
    for r in mixed.collect():
        turns.setdefault(r.doc_id, []).append(r.turn)
    assert all(sorted(t) == list(range(1, len(t) + 1)) and len(t) <= 2 for t in turns.values())
    assert max(map(len, turns.values())) == 2


def test_all_stages(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = pipeline.run(spark, f"{tmp_path}/full").withColumn("back", pieces.decode(F.col("piece_ids"), merge_model())).collect()
    assert found and all(r.back == texts[r.doc_id] and r.doc_id < 40 for r in found)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert pipeline.run(spark, os.path.join(tmp_path, "none")).count() == 0
