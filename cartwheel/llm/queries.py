"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import scratch_dir
from . import (conversation_trie, embedding_dedup, infill, language_id, license_scan, lm_scoring, mixing, ngram_join, pieces,
               secret_ledger, shards, url_filter, vector_search)

DIGEST_RUN = 4096


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC32 of its id, modulo the number of folds."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def merge_model() -> str:
    """The merge model of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that learns from six folds of seven."""
    docs = _read(spark, data_dir, "documents")
    model = lm_scoring.LanguageModel(docs.filter(fold(F.col("doc_id"), 7) != 2))
    return model.score(docs).select(
        "doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with profiles from four folds of five."""
    docs = _read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = language_id.language_of(language_id.learn_profiles(docs.filter(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as shards in training order and lists every sequence with its place."""
    return shards.write_shards(_read(spark, data_dir, "documents"), scratch_dir(spark, "shards"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of each vector whose id is divisible by 20."""
    return vector_search.top_inner_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document under 10 % merge dropout, and whether they decode to the same text."""
    docs = _read(spark, data_dir, "documents")
    made = docs.select("doc_id", pieces.encode_checked(F.col("text"), F.col("doc_id"), merge_model(), dropout=0.1).alias("made"))
    return made.select("doc_id", F.size("made.piece_ids").alias("n_pieces"), "made.piece_ids", "made.lossless")


def license_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice or text in the documents."""
    return license_scan.scan_licenses(_read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is admitted, and by which rule."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(_read(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % or more of their word 5-grams."""
    return ngram_join.ngram_join(_read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mixing.mix_sources(_read(spark, data_dir, "documents"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of `conversations`, with a digest of the ones that end there.

    `ends_sha256` is the SHA-256 of their ids, ascending and joined by commas.  Ids are
    sorted and joined in runs of a bounded size, on all tasks.  Only the digest has to be taken in
    order, so the runs of one node stream through one task, a batch at a time.
    """
    trie = conversation_trie.conversation_trie(turns, conversations)
    ends = conversation_trie.numbered(trie.ends, "node", [F.col("conv_id")], "place")
    runs = ends.groupBy("node", F.floor((F.col("place") - 1) / DIGEST_RUN).alias("run")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    digests = runs.select("node.a", "node.b", "run", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "run").mapInArrow(_digest_runs, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")
    return trie.nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _digest_runs(batches) -> Iterator[pa.RecordBatch]:
    """The digest of the joined ids of each stretch of rows with equal `a` and `b`; it may go on in the next batch."""

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"a": a, "b": b, "ends_sha256": digest.hexdigest()} for (a, b), digest in done],
            pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

    node, digest = None, None
    for batch in batches:
        a, b, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
        starts = np.flatnonzero((np.diff(a, prepend=0) != 0) | (np.diff(b, prepend=0) != 0) | (np.arange(len(a)) == 0))
        done = []
        for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(a)], strict=True):
            text = ",".join(ids[i:j].to_pylist()).encode()
            if node == (int(a[i]), int(b[i])):
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((node, digest))
            node, digest = (int(a[i]), int(b[i])), sha256(text)
        yield rows(done)
    if node is not None:
        yield rows([(node, digest)])


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at line ends for fill-in-the-middle training, as digests of the output and of the text rebuilt from it."""
    made = infill.fill_in_middle(_read(spark, data_dir, "documents"), seed=7)
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    docs = _read(spark, data_dir, "documents")
    ledger = secret_ledger.SecretLedger(spark, scratch_dir(spark, "secret-ledger"))
    ledger.scan(docs)
    kinds = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of_kind(*names: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*names))

    return ledger.findings(docs, ["doc_id"]).select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(of_kind(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
