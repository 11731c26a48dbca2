"""Mixing sources to target weights under a limit on repetition.

Targets are set by capped water-filling: every source gets its weight's share
of the mix; one whose share exceeds the most repetitions allowed is clamped
there, and the excess is shared again among the others by weight, until no
source is above its limit.  A source then takes every document the same whole
number of times, and the rest of its target from documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import with_row_number
from .storage import stored

SLOTS = 1 << 12


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """`sources` (with `source_size`, `weight`) plus `target`, by capped water-filling.

    Each round clamps the sources above their limit and spreads what is left
    over the others; only three sums a round reach the driver.  Where all
    limits together are below `total`, every source ends at its limit.
    """
    limit = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        over = F.col("weight") * level >= limit
        n, held, open_weight = sources.agg(
            F.count(F.when(over, 1)), F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))).first()
        if n == clamped or not open_weight:
            break
        level, clamped = max(level, (total - held) / open_weight), n
    return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """Words that the mix takes from each document: doc_id, source, size, source_size, target, taken.

    Sources in code point order, null last, weigh `weights` in turn and share
    `share` times all words.  A document is taken a whole number of times, and
    once more if its seeded slot is below its source's cut; in the slot at the
    cut each document gives the same part of its words.  So a source misses its
    target by rounding only, no document exceeds `max_epochs` times its size,
    and reruns agree.  A null text has size 0; a source without words has target 0.
    """
    slot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS))
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), slot.alias("slot")), "sizes")
    slots = stored(sized.groupBy("source", "slot").agg(F.sum("size").alias("words")), "slots")
    per_source = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    numbered = stored(with_row_number(per_source, order, "place").withColumn("weight", weight), "sources")
    total = numbered.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * share
    targets = fill_targets(numbered, total, max_epochs).drop("place", "weight")

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = _cut_slots(slots, targets.withColumns({"whole": whole.cast("long")}))
    same = sized["source"].eqNullSafe(cuts["source"])
    part = F.when(F.col("slot") < F.col("cut"), F.col("size")).when(
        F.col("slot") == F.col("cut"), F.round(F.col("size") * F.col("part"))).otherwise(0)
    return sized.join(cuts, same).select(
        "doc_id", sized["source"], "size", "source_size", "target",
        (F.col("whole") * F.col("size") + part).cast("long").alias("taken"))


def _cut_slots(slots: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the slot where its fractional repetition ends, and the part of that slot it takes."""
    by_slot = slots.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("slot", "words"))).alias("slots"))
    walk = F.aggregate(
        "slots", F.struct(F.lit(SLOTS).cast("long").alias("cut"), F.lit(0.0).alias("part"), F.col("rest").alias("left")),
        lambda at, s: F.when(at["left"] <= 0, at).when(
            s["words"] > at["left"], F.struct(s["slot"].cast("long").alias("cut"),
                                              (at["left"] / s["words"]).alias("part"), F.lit(0.0).alias("left"))).otherwise(
            F.struct((s["slot"] + 1).cast("long").alias("cut"), F.lit(0.0).alias("part"),
                     (at["left"] - s["words"]).alias("left"))))
    joined = targets.join(by_slot.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rest = (F.col("target") - F.col("whole") * F.col("source_size")).cast("double")
    return joined.withColumn("rest", rest).withColumn("walk", walk).select(
        "source", "source_size", "target", "whole",
        F.when(F.col("rest") > 0, F.col("walk.cut")).otherwise(-1).alias("cut"), F.col("walk.part").alias("part"))
