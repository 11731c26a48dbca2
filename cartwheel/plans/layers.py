"""The pipeline's layers, built lazily from a folder of landed feed tables.

`Layers` wires raw loads, validated tables, dimensions, the fact, anomalies
and marts.  Each layer is built once per `Layers` object and shared by the
layers above it, so one plan reads each feed once and Spark can reuse the
common exchanges.  Nothing runs until a result is written or collected,
except the small checkpoints that fix global numbering.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import anomalies, dimensions, facts, marts
from ..operators.numbering import materialize
from ..operators.raw_load import QUARANTINE_DDL, convert, quarantine, raw_table
from ..operators.validation import validate
from ..schemas import ENTITIES, raw_ddl
from ..sources import tables
from ..sources.feeds import read_feed


class Layers:
    def __init__(self, spark: SparkSession, feeds_dir: str, run_ts=None):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self._run_ts = run_ts
        self._feeds: dict[str, DataFrame] = {}
        self._converted: dict[str, DataFrame] = {}

    # --- ingest -----------------------------------------------------------
    def feed(self, entity: str) -> DataFrame:
        """The feed with the files that it had when first asked for, so that all layers show one state of it."""
        if entity not in self._feeds:
            self._feeds[entity] = read_feed(self.spark, self.feeds_dir, entity)
        return self._feeds[entity]

    def converted(self, entity: str) -> DataFrame:
        if entity not in self._converted:
            self._converted[entity] = convert(self.feed(entity), entity)
        return self._converted[entity]

    def raw(self, entity: str) -> DataFrame:
        return raw_table(self.converted(entity), entity)

    def quarantine(self, entity: str) -> DataFrame:
        return quarantine(self.converted(entity), entity)

    @cached_property
    def raws(self) -> dict[str, DataFrame]:
        return {e: self.raw(e) for e in ENTITIES}

    @cached_property
    def quarantines(self) -> dict[str, DataFrame]:
        return {e: self.quarantine(e) for e in ENTITIES}

    # --- validated --------------------------------------------------------
    @cached_property
    def validated(self) -> dict[str, DataFrame]:
        return {e: validate(self.raws[e], e) for e in ENTITIES}

    # --- curated ----------------------------------------------------------
    @cached_property
    def customer_history(self) -> DataFrame:
        return dimensions.customer_history(self.raws["customers"])

    @cached_property
    def products(self) -> DataFrame:
        return dimensions.product_dimension(self.raws["products"])

    @cached_property
    def fact_lines(self) -> DataFrame:
        v = self.validated
        return facts.fact_lines(v["orders"], v["order_items"], self.customer_history, self.products)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.fact_orders(self.fact_lines)

    # --- anomalies --------------------------------------------------------
    @property
    def run_ts(self):
        """Detection time: the given run time, else the newest landing time."""
        if self._run_ts is None:
            latest = None
            for e in ("orders", "order_items", "customers", "products", "user_activity"):
                part = self.feed(e).select("landed_at")
                latest = part if latest is None else latest.unionByName(part)
            self._run_ts = latest.agg(F.max("landed_at")).first()[0]
        return self._run_ts

    @cached_property
    def shared_fact(self) -> DataFrame:
        """The fact written once, for plans in which several rules read it."""
        return materialize(self.fact)

    @cached_property
    def anomaly_log(self) -> DataFrame:
        return anomalies.anomaly_log_rows(self.shared_fact, self.validated["user_activity"], self.run_ts)

    @cached_property
    def anomaly_mart(self) -> DataFrame:
        return anomalies.anomaly_mart(self.anomaly_log)

    # --- marts ------------------------------------------------------------
    @cached_property
    def customer_mart(self) -> DataFrame:
        return marts.customer_mart(self.customer_history)

    @cached_property
    def order_mart(self) -> DataFrame:
        """Resolved order lines; reads the written fact if this plan already wrote it."""
        return marts.order_mart(self.__dict__.get("shared_fact", self.fact))

    @cached_property
    def product_mart(self) -> DataFrame:
        return marts.product_mart(self.products, self.fact)


class LandedTables:
    """The raw and quarantine tables that the landing ingest keeps in a warehouse.

    `after` and `upto` bound the ingest batches that are read.
    """

    def __init__(self, spark: SparkSession, warehouse: str, after: int | None = None, upto: int | None = None):
        def read(table: str, ddl: str) -> DataFrame:
            before = None if upto is None else upto + 1
            return tables.read_batches(spark, f"{warehouse}/{table}", StructType.fromDDL(ddl), before=before, after=after)

        self.raws = {e: read(f"raw/{e}", raw_ddl(e)) for e in ENTITIES}
        self.quarantines = {e: read(f"quarantine/{e}", QUARANTINE_DDL) for e in ENTITIES}
