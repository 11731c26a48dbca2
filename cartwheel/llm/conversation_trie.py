"""A trie of conversations by their common first turns, with totals of every subtree.

Totals are rolled up in bands of `HEIGHT` levels.  Inside a band every node
adds its weight to its ancestors there, so no row is repeated more than `HEIGHT`
times.  Once the total of a band's root is known, it is added to the root's
ancestors in the band above as if it were one node's weight.  The band roots form a smaller trie,
which is rolled up in the same way, so that a trie of depth d takes about log d rounds.

A node is known by the exclusive or of the hashes of its turns and their places,
which can be computed for parts of a conversation apart: no step needs a
whole conversation in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .skew import join_to_unique
from .storage import stored

HEIGHT = 8
RUN = 4096
_NODE = "struct<a:bigint,b:bigint>"


def numbered(rows: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """`rows` with their place in their group, from 1; a group may span many tasks.

    Rows that are equal in `order` follow each other in any order, which stays the same as the result is stored.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(parts, F.col(group), *order).sortWithinPartitions(F.col(group), *order).withColumns(
        {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "numbered")
    runs = dealt.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return dealt.join(runs, [group, "_part"]).withColumn(
        name, F.col("_at") - F.col("_first") + F.col("_before") + 1).drop("_part", "_at", "_first", "_before")


def _with_nodes(turns: DataFrame) -> DataFrame:
    """Adds `node`, which stands for all turns of the conversation up to this one."""
    own = turns.withColumns({"_a": F.xxhash64("depth", "_one", "_two"), "_b": F.xxhash64("_two", "_one", "depth"),
                             "_run": F.floor((F.col("depth") - 1) / RUN)})
    runs = own.groupBy("conv_id", "_run").agg(F.bit_xor("_a").alias("_ra"), F.bit_xor("_b").alias("_rb"))
    later = Window.partitionBy("conv_id").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("conv_id", "_run", F.bit_xor("_ra").over(later).alias("_ra"),
                         F.bit_xor("_rb").over(later).alias("_rb")).filter("_run > 0")
    upto = Window.partitionBy("conv_id", "_run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = own.withColumns({"_a": F.bit_xor("_a").over(upto), "_b": F.bit_xor("_b").over(upto)})
    return within.join(before, ["conv_id", "_run"], "left").select(
        "conv_id", "depth", "chars", F.struct(F.col("_a").bitwiseXOR(F.coalesce("_ra", F.lit(0))).alias("a"),
                                              F.col("_b").bitwiseXOR(F.coalesce("_rb", F.lit(0))).alias("b")).alias("node"))


def _root() -> Column:
    return F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")


def _with_ancestors(turns: DataFrame, levels: int) -> DataFrame:
    """Each turn once for each level of bands that its depth is part of, with `above`: its ancestors in the band, top first.

    Level k has the depths divisible by HEIGHT^k.  A band's root also closes the band above it.
    """
    steps = F.array(*[F.lit(HEIGHT ** k) for k in range(levels)])
    at = turns.select("*", F.posexplode(F.filter(steps, lambda s: F.col("depth") % s == 0)).alias("level", "_step"))
    at = at.withColumn("place", F.expr("depth div _step"))
    band = F.expr(f"place div {HEIGHT}")
    at = at.withColumn("_band", F.explode(F.when(F.col("place") % HEIGHT == 0, F.array(band - 1, band)).otherwise(F.array(band))))
    before = Window.partitionBy("conv_id", "level", "_band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    above = F.collect_list("node").over(before)
    top = F.when(F.col("_band") == 0, F.array(F.struct(*_root()))).otherwise(F.array().cast(f"array<{_NODE}>"))
    return at.withColumn("above", F.concat(top, above)).filter(F.col("place") > F.col("_band") * HEIGHT).drop("_step", "_band")


@dataclass
class Trie:
    """`nodes`: node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_chars.
    `ends`: conv_id and the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in `turns` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns, each a role and a text; its members
    are the conversations that start with it, and it is named after the smallest.  The root, at depth 0, has
    all.  `n_leaves` and `saved_chars` are totals of the subtree with its top: childless nodes, and the code points of
    a node's last text for each member but one, which a store of shared prefixes saves.

    Turns go by `turn`, null first, and repeated numbers by role and text hash.  Null roles
    and texts count as empty.  `conversations` (conv_id) may add some without turns, which are
    members of the root.  Without any conversation there is no node.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    keyed = turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("_one"),
                         F.xxhash64(text, role).alias("_two"), F.char_length(text).cast("bigint").alias("chars"))
    placed = stored(_with_nodes(numbered(keyed, "conv_id", [F.col(c).asc_nulls_first() for c in ("turn", "role", "_one", "_two")], "depth")),
                    "turns")
    root = F.struct(*_root())
    names = placed.select("conv_id") if conversations is None else placed.select("conv_id").union(conversations.select("conv_id"))
    last = placed.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = stored(names.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node")), "ends")

    deepest = placed.agg(F.max("depth")).first()[0] or 0
    levels = 1
    while HEIGHT ** levels <= deepest:
        levels += 1
    seen = _with_ancestors(placed, levels).groupBy("level", "node").agg(
        F.min("depth").alias("depth"), F.min("place").alias("place"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.first("above").alias("above"))
    bands = stored(seen, "bands")
    ended = ends.groupBy("node").agg(F.count(F.lit(1)).alias("ended"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        root.alias("node"), F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("chars"),
        F.lit(None).cast(_NODE).alias("parent"))
    own = bands.filter("level = 0").select(
        "node", "depth", "conv_id", "n_convs", "chars", F.element_at("above", -1).alias("parent")).unionByName(top)
    own = stored(own.join(ended, "node", "left").select(
        *own.columns, (F.coalesce("ended", F.lit(0)) == F.col("n_convs")).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "nodes")

    totals = _subtree_totals(own.select("node", "leaves", "saved"), bands, levels)
    children = own.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = own.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = join_to_unique(own, parents, "parent")
    nodes = named.join(totals, "node").join(children, "node", "left").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves_total").alias("n_leaves"), F.col("saved_total").alias("saved_chars"))
    return Trie(nodes, ends)


def _subtree_totals(weights: DataFrame, bands: DataFrame, levels: int) -> DataFrame:
    """`node`, `leaves_total` and `saved_total`: the weights of each node's subtree."""

    def summed(rows: DataFrame, node: Column, suffix: str = "") -> DataFrame:
        return rows.groupBy(node.alias("node")).agg(F.sum("leaves").alias(f"leaves{suffix}"), F.sum("saved").alias(f"saved{suffix}"))

    closes = F.coalesce(F.col("place") % HEIGHT == 0, F.lit(True))  # a band's root, or the root of all
    at_level = []
    for level in range(levels):
        rows = weights.join(bands.filter(F.col("level") == level).select("node", "place", "above"), "node", "left")
        at_level.append(rows)
        if level < levels - 1:  # the weight of each band goes to its root
            weights = stored(summed(rows, F.when(closes, F.col("node")).otherwise(F.col("above")[0])), "band_weights")

    itself, above = F.array("node"), F.coalesce("above", F.array().cast(f"array<{_NODE}>"))
    done = summed(at_level[-1].withColumn("node", F.explode(F.concat(above, itself))), F.col("node"), "_total")
    for rows in reversed(at_level[:-1]):
        done = stored(done, "band_totals")
        roots = rows.filter(closes).select("node", "above").join(done, "node").select(
            "above", "node", F.col("leaves_total").alias("leaves"), F.col("saved_total").alias("saved"))
        inner = rows.filter(~closes).select("above", "node", "leaves", "saved")
        below = F.slice(above, 2, HEIGHT)  # the first one is a band's root, whose total is known
        given = roots.withColumn("node", F.explode(below)).unionByName(
            inner.withColumn("node", F.explode(F.concat(below, itself))))
        done = done.unionByName(summed(given, F.col("node"), "_total"))
    return done
