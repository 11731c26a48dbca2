"""Secret scans over all versions of files, with a ledger of what was scanned by which rule.

A text is known by its SHA-256, so copies and unchanged files are scanned
once.  The ledger records for each such blob the rules, with their versions,
that it was scanned by, and what they found.  A later scan reads only new blobs, or
new and changed rules on old ones.  Findings are joined back to every
place where the blob occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources import tables
from .skew import join_to_unique
from .words import text_slices

SPANS = "array<struct<rule:string,start:bigint,end:bigint>>"
LEDGER_DDL = f"blob binary, rules array<string>, found {SPANS}"


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` (over ASCII text) count if their `group` has `least` characters or more.

    Raise `version` with every change, so that old texts are scanned again.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{20,}"),
    Rule("bearer", r"\b(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}\b"),
)


def _scan(batches, rules: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    """The spans of each text, in code points, by the rules named beside it."""
    compiled = [(r, re.compile(r.pattern.encode())) for r in rules]
    kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        wanted = batch.column(1).to_pylist()
        for first, end, data, bounds in text_slices(batch.column(2)):
            whole, out = data.tobytes(), []
            for names, a, b in zip(wanted[first:end], bounds.tolist(), bounds[1:].tolist(), strict=False):
                text = whole[a:b]
                spans = [(r.name, *m.span()) for r, pattern in compiled if r.name in names
                         for m in pattern.finditer(text) if len(m[r.group]) >= r.least]
                if spans:
                    chars = np.concatenate([[0], np.cumsum((data[a:b] & 0xC0) != 0x80)])
                    spans = [{"rule": name, "start": int(chars[i]), "end": int(chars[j])} for name, i, j in spans]
                out.append(spans)
            part = slice(first, end)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part], batch.column(1)[part], pa.array(out, kind)], ["blob", "rules", "found"])


class SecretLedger:
    """What was scanned and found so far, in the Parquet table `path`, one folder for each scan.

    One scan at a time may write; one that was broken off leaves nothing behind.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.spark, self.path, self.rules = spark, path, tuple(rules)

    def entries(self) -> DataFrame:
        """`blob`, `rules` and `found` of every blob and scan."""
        return tables.read_batches(self.spark, self.path, StructType.fromDDL(LEDGER_DDL))

    def unseen(self, blobs: DataFrame) -> DataFrame:
        """`blobs` with the `rules` that each was not scanned by yet; those without any are left out."""
        names = F.array(*[F.lit(r.name) for r in self.rules])
        if not tables.child_numbers(self.spark, self.path, "batch_id"):
            return blobs.withColumn("rules", names)
        seen = self.entries().groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("_seen"))
        todo = blobs.select("blob").distinct().join(seen, "blob", "left").select(
            "blob", F.array_except(names, F.coalesce("_seen", F.array().cast("array<string>"))).alias("rules"))
        return blobs.join(todo.filter(F.size("rules") > 0), "blob")

    def scan(self, versions: DataFrame, text: str = "text") -> int:
        """Scans every text of `versions` by the rules that it was not scanned by yet; returns the number of blobs scanned.

        A null text counts as empty.
        """
        texts = versions.select(_address(F.col(text)).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
        todo = self.unseen(texts).groupBy("blob").agg(F.first("rules").alias("rules"), F.first("text").alias("text"))
        rules = self.rules
        found = todo.mapInArrow(lambda batches: _scan(batches, rules), LEDGER_DDL)
        batch = (tables.child_numbers(self.spark, self.path, "batch_id") or [0])[-1] + 1
        tables.write_batch(found, self.path, batch)
        return tables.count_rows(tables.read_batches(self.spark, self.path, StructType.fromDDL("blob binary"), after=batch - 1))

    def findings(self, versions: DataFrame, ids: Sequence[str], text: str = "text") -> DataFrame:
        """The columns `ids` of every row of `versions`, its `blob`, and its `spans` (kind, start, end) by the present rules.

        Spans are in code points with the end left out, ordered by start, then by the rules'
        order.  Texts that were not scanned have none.
        """
        order = F.create_map(*[F.lit(x) for i, r in enumerate(self.rules) for x in (r.name, i)])
        kinds = F.array(*[F.lit(r.kind) for r in self.rules])
        spans = self.entries().filter(F.size("found") > 0).groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("found"))
        known = F.filter("found", lambda s: F.map_contains_key(order, s["rule"]))
        placed = F.array_sort(F.transform(known, lambda s: F.struct(s["start"], order[s["rule"]].alias("rule"), s["end"])))
        spans = spans.select("blob", F.transform(placed, lambda s: F.struct(
            kinds[s["rule"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
        places = versions.select(*ids, _address(F.col(text)).alias("blob"))
        empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
        return join_to_unique(places, spans, "blob").withColumn("spans", F.coalesce("spans", empty))


def _address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
