"""From raw documents to token ids: language, near duplicates, source mix, encoding.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the same columns; the mix adds `turn`, the last returns piece ids.  `run` stores each
stage's result in the cluster's shared folder, so a lost executor repeats no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import language_id, mixing, ngram_join, pieces
from cartwheel.llm.queries import merge_model
from cartwheel.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, which fills `lang` where it is null; those without letters go.

    If no document has a language to learn from, all with letters stay as they are.
    """
    profiles = stored(language_id.learn_profiles(docs), "profiles")
    if profiles.isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.language_of(profiles, F.col("text"))
    told = docs.select(F.struct("*").alias("doc"), F.explode(F.array(found)).alias("found"))  # one row each; keeps the filter above the prediction
    lang = F.coalesce("doc.lang", "found.lang").alias("lang")
    return told.filter(F.col("found.lang") != language_id.UNDETERMINED).select(
        *[lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most of its word 5-grams: the one with the smallest id."""
    kept = ngram_join.ngram_join(docs).filter("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated as the source mix asks, numbered by `turn`; those that it doesn't take go.

    A document of which the mix takes a part is there if the part is half or more.
    A column `turn` that the documents have already is replaced.
    """
    taken = mixing.mix_sources(docs).filter("taken > 0").select(
        "doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times")).filter("_times > 0")
    return docs.join(taken, "doc_id").select(
        *[c for c in docs.columns if c.lower() != "turn"], F.explode(F.sequence(F.lit(1), "_times")).alias("turn"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, with merge dropout that differs between its repetitions."""
    ids = pieces.encode(F.col("text"), F.col("doc_id"), merge_model(), dropout=0.1, turn=F.col("turn"))
    return docs.select("doc_id", "source", "lang", ids.alias("piece_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_by_source),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
