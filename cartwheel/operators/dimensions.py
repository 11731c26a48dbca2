"""Dimensions of the star schema: type 2 customers, type 1 products, dates.

Both customer and product dimensions are derived from the raw loads taken in
increments by load time.  Each increment's source row for a key is the newest
row of that increment, kept only when it passes the entity's rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LOAD_TS
from .numbering import key_digit, materialize, with_row_number
from .validation import passing, survivors

CUSTOMER_DIM_COLUMNS = [
    "customer_sk", "customer_id", "name", "city", "signup_date",
    "effective_start", "effective_end", "is_current",
]
PRODUCT_DIM_COLUMNS = ["product_sk", "product_id", "product_name", "category", "price"]
CUSTOMER_DIM_DDL = (
    "customer_sk bigint, customer_id string, name string, city string, signup_date date, "
    "effective_start timestamp_ntz, effective_end timestamp_ntz, is_current boolean")
PRODUCT_DIM_DDL = "product_sk bigint, product_id string, product_name string, category string, price decimal(10,2)"


def increment_sources(raw: DataFrame, entity: str) -> DataFrame:
    """Per key and load time, the newest row if it passes the rules."""
    return passing(survivors(raw, entity, per_increment=True), entity)


def customer_version_starts(sources: DataFrame, null_safe: bool = False) -> DataFrame:
    """Marks the source rows that open a new customer version.

    A row opens a version when its key has no version yet, or when name or
    city differ from the current version with `<>` semantics (a comparison
    with NULL is no change).  Names are never NULL in sources, so every name
    change opens a version and all rows of a version share its name.  Within
    a run of equal names, the version's city is the city of the row that
    opened it: a NULL city there means no later city can differ, otherwise a
    version opens at each non-NULL city that differs from the last non-NULL
    city of the run.  This turns the sequential rule into window functions
    over each key's increments.

    With `null_safe`, a change to or from NULL also opens a version; every
    non-opening row then equals its version, so a row opens exactly when its
    name or city differs null-safely from the previous row of its key.
    """
    by_time = Window.partitionBy("customer_id").orderBy(LOAD_TS)
    if null_safe:
        first = F.lag("name").over(by_time).isNull()
        differs = ~F.lag("name").over(by_time).eqNullSafe(F.col("name")) | \
            ~F.lag("city").over(by_time).eqNullSafe(F.col("city"))
        return sources.withColumn("_opens", first | differs)
    prev_name = F.lag("name").over(by_time)
    s = sources.withColumn("_name_start", prev_name.isNull() | (F.col("name") != prev_name))
    s = s.withColumn(
        "_run", F.sum(F.col("_name_start").cast("int")).over(
            by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_run = Window.partitionBy("customer_id", "_run").orderBy(LOAD_TS)
    run_city = F.first("city").over(in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev_city = F.last("city", ignorenulls=True).over(in_run.rowsBetween(Window.unboundedPreceding, -1))
    city_change = run_city.isNotNull() & F.col("city").isNotNull() & (F.col("city") != prev_city)
    return s.withColumn("_opens", F.col("_name_start") | F.coalesce(city_change, F.lit(False)))


def customer_history(raw_customers: DataFrame, null_safe: bool = False) -> DataFrame:
    """Type 2 customer dimension built from all increments of the raw load.

    One row per version with [effective_start, effective_end) intervals that
    neither overlap nor leave gaps.  `customer_sk` numbers versions by start
    time first (then a hash digit of the key, then the key), so keys of
    existing versions never change as later increments arrive.
    """
    sources = increment_sources(raw_customers, "customers")
    opens = customer_version_starts(sources, null_safe).filter("_opens")
    next_start = F.lead(LOAD_TS).over(Window.partitionBy("customer_id").orderBy(LOAD_TS))
    versions = opens.select(
        "customer_id", "name", "city", "signup_date",
        F.col(LOAD_TS).alias("effective_start"),
        next_start.alias("effective_end"),
    ).withColumn("is_current", F.col("effective_end").isNull())
    numbered = with_row_number(versions, [F.col("effective_start"), key_digit(F.col("customer_id")), F.col("customer_id")], "customer_sk")
    return numbered.select(*CUSTOMER_DIM_COLUMNS)


def product_dimension(raw_products: DataFrame) -> DataFrame:
    """Type 1 product dimension: values of the latest passing increment.

    `product_sk` numbers products by the time they first passed (then a hash
    bucket of the key, then the key), so an update never changes it.
    """
    sources = increment_sources(raw_products, "products")
    latest = sources.groupBy("product_id").agg(
        F.max(F.struct(LOAD_TS, "product_name", "category", "price")).alias("_latest"),
        F.min(LOAD_TS).alias("_first_seen"),
    ).select("product_id", "_first_seen", "_latest.product_name", "_latest.category", "_latest.price")
    numbered = with_row_number(latest, [F.col("_first_seen"), key_digit(F.col("product_id")), F.col("product_id")], "product_sk")
    return numbered.select(*PRODUCT_DIM_COLUMNS)


def product_price_history(raw_products: DataFrame) -> DataFrame:
    """Price periods per product from the passing increments, equal runs collapsed."""
    sources = increment_sources(raw_products, "products").select("product_id", "price", LOAD_TS)
    by_time = Window.partitionBy("product_id").orderBy(LOAD_TS)
    prev = F.lag("price").over(by_time)
    first = F.row_number().over(by_time) == 1
    marked = sources.withColumn("_starts", first | ~prev.eqNullSafe(F.col("price")))
    changes = marked.filter("_starts")
    return changes.select(
        "product_id", "price",
        F.col(LOAD_TS).alias("valid_from"),
        F.lead(LOAD_TS).over(by_time).alias("valid_to"),
    )


def dim_date(validated_orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last order day, inclusive."""
    span = validated_orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
    )


# --- incremental maintenance for scheduled runs ---------------------------------


def _next_keys(new_rows: DataFrame, existing: DataFrame, sk: str, order: list[str]) -> DataFrame:
    """Assigns `sk` to `new_rows` after the largest key already in use."""
    base = existing.agg(F.coalesce(F.max(sk), F.lit(0)).cast("long")).scalar()
    numbered = with_row_number(new_rows, [key_digit(F.concat_ws("|", *[F.col(c) for c in order])), *[F.col(c) for c in order]], "_n")
    return numbered.withColumn(sk, base + F.col("_n")).drop("_n")


def scd2_apply(dim: DataFrame, source: DataFrame, run_ts, null_safe: bool = False) -> DataFrame:
    """One type 2 step: close changed current versions and open new ones.

    `source` has one passing row per customer key.  Keys missing from the
    source keep their open version.  Closing and opening use the same
    `run_ts`, so intervals stay gap-free.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    current = dim.filter("is_current")
    history = dim.filter(~F.col("is_current"))
    s = source.select("customer_id", "name", "city", "signup_date").withColumn("_in_source", F.lit(True))
    matched = current.alias("d").join(s.alias("s"), "customer_id", "left")
    if null_safe:
        changed = F.coalesce(F.col("s._in_source"), F.lit(False)) & (
            ~F.col("d.name").eqNullSafe(F.col("s.name")) | ~F.col("d.city").eqNullSafe(F.col("s.city")))
    else:
        changed = F.coalesce(
            (F.col("d.name") != F.col("s.name")) | (F.col("d.city") != F.col("s.city")), F.lit(False))
    flagged = matched.select("customer_id", *[F.col(f"d.{c}") for c in CUSTOMER_DIM_COLUMNS if c != "customer_id"],
                             changed.alias("_changed"))
    kept = flagged.filter(~F.col("_changed")).select(*CUSTOMER_DIM_COLUMNS)
    closed = flagged.filter("_changed").withColumns(
        {"effective_end": ts, "is_current": F.lit(False)}).select(*CUSTOMER_DIM_COLUMNS)
    still_open = kept.select("customer_id")
    opening = s.join(still_open, "customer_id", "left_anti").withColumns(
        {"effective_start": ts, "effective_end": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True)})
    opened = _next_keys(opening, dim, "customer_sk", ["customer_id"]).select(*CUSTOMER_DIM_COLUMNS)
    return history.unionByName(kept).unionByName(closed).unionByName(opened)


def scd1_apply(dim: DataFrame, source: DataFrame) -> DataFrame:
    """One type 1 step: overwrite matched products (NULLs included), insert new ones."""
    s = source.select("product_id", "product_name", "category", "price").withColumn("_present", F.lit(True))
    merged = dim.alias("d").join(s.alias("s"), "product_id", "left").select(
        "d.product_sk", "product_id",
        *[F.when(F.col("s._present"), F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c)
          for c in ("product_name", "category", "price")],
    )
    inserted = _next_keys(s.drop("_present").join(dim.select("product_id"), "product_id", "left_anti"), dim,
                          "product_sk", ["product_id"])
    return merged.select(*PRODUCT_DIM_COLUMNS).unionByName(inserted.select(*PRODUCT_DIM_COLUMNS))


# --- applying new increments to a stored dimension ------------------------------


def customer_history_update(history: DataFrame, new_raw: DataFrame, null_safe: bool = False) -> DataFrame:
    """The type 2 history after the increments of `new_raw`, all later than `history`.

    Each key in the new increments is seeded with its current version, which
    carries everything the version rules need from the past: the name, and
    the city that any later city is compared with.  The same window rules as
    `customer_history` then run over the seeds and the new increments only,
    so the stored history is read once and only touched keys are reordered.
    New versions are numbered after the largest key in use, in the same
    order a full rebuild would give them.
    """
    sources = increment_sources(new_raw, "customers").select(
        "customer_id", "name", "city", "signup_date", LOAD_TS)
    touched = sources.select("customer_id").distinct()
    seeds = history.filter("is_current").join(touched, "customer_id", "left_semi").select(
        "customer_id", "name", "city", "signup_date", F.col("effective_start").alias(LOAD_TS), "customer_sk")
    rows = sources.withColumn("customer_sk", F.lit(None).cast("bigint")).unionByName(seeds)
    opens = customer_version_starts(rows, null_safe).filter("_opens")
    ends = opens.withColumn("_end", F.lead(LOAD_TS).over(Window.partitionBy("customer_id").orderBy(LOAD_TS)))
    ends = materialize(ends.select("customer_id", "name", "city", "signup_date", LOAD_TS, "customer_sk", "_end"))
    closing = ends.filter(F.col("customer_sk").isNotNull() & F.col("_end").isNotNull()).select(
        "customer_sk", F.col("_end").alias("_closed_at"))
    kept = history.join(closing, "customer_sk", "left").select(
        *[c for c in CUSTOMER_DIM_COLUMNS if c not in ("effective_end", "is_current")],
        F.coalesce("_closed_at", "effective_end").alias("effective_end"),
        (F.col("is_current") & F.col("_closed_at").isNull()).alias("is_current"),
    )
    opened = ends.filter(F.col("customer_sk").isNull()).select(
        "customer_id", "name", "city", "signup_date", F.col(LOAD_TS).alias("effective_start"),
        F.col("_end").alias("effective_end"), F.col("_end").isNull().alias("is_current"))
    base = history.agg(F.coalesce(F.max("customer_sk"), F.lit(0)).cast("long")).scalar()
    numbered = with_row_number(opened, [F.col("effective_start"), key_digit(F.col("customer_id")), F.col("customer_id")], "_n")
    new_versions = numbered.withColumn("customer_sk", base + F.col("_n")).select(*CUSTOMER_DIM_COLUMNS)
    return kept.select(*CUSTOMER_DIM_COLUMNS).unionByName(new_versions)


def product_dimension_update(dim: DataFrame, new_raw: DataFrame) -> DataFrame:
    """The type 1 product dimension after the increments of `new_raw`.

    Products passing in a new increment take the values of their latest
    passing increment; unseen products are numbered after the largest key in
    use, by first passing time, as a full rebuild would number them.
    """
    sources = increment_sources(new_raw, "products")
    latest = sources.groupBy("product_id").agg(
        F.max(F.struct(LOAD_TS, "product_name", "category", "price")).alias("_latest"),
        F.min(LOAD_TS).alias("_first_seen"),
    ).select("product_id", "_first_seen", "_latest.product_name", "_latest.category", "_latest.price")
    updated = dim.select("product_sk", "product_id").join(latest, "product_id").select(*PRODUCT_DIM_COLUMNS)
    unchanged = dim.join(latest.select("product_id"), "product_id", "left_anti").select(*PRODUCT_DIM_COLUMNS)
    fresh = latest.join(dim.select("product_id"), "product_id", "left_anti")
    base = dim.agg(F.coalesce(F.max("product_sk"), F.lit(0)).cast("long")).scalar()
    numbered = with_row_number(fresh, [F.col("_first_seen"), key_digit(F.col("product_id")), F.col("product_id")], "_n")
    inserted = numbered.withColumn("product_sk", base + F.col("_n")).select(*PRODUCT_DIM_COLUMNS)
    return unchanged.unionByName(updated).unionByName(inserted)
