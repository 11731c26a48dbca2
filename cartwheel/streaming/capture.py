"""Change capture over a raw table by load time, with consumer positions.

A consumer reads the rows loaded after its position and up to a chosen
bound; consecutive windows partition the table.  The position is recorded
only after the consumer's downstream write, so a failed consumer re-reads
the same window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import LOAD_TS
from ..sources import tables

POSITION_DDL = "consumer string, position timestamp_ntz"


def changes(raw: DataFrame, after=None, upto=None) -> DataFrame:
    """Rows with after < _load_timestamp <= upto; a NULL bound is open."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(LOAD_TS) > F.lit(after).cast("timestamp_ntz"))
    if upto is not None:
        cond = cond & (F.col(LOAD_TS) <= F.lit(upto).cast("timestamp_ntz"))
    return raw.filter(cond)


def position(spark: SparkSession, positions_table: str, consumer: str):
    rows = tables.read_batches(spark, positions_table, StructType.fromDDL(POSITION_DDL)).filter(
        F.col("consumer") == consumer).agg(F.max("position")).first()
    return rows[0]


def commit(spark: SparkSession, positions_table: str, consumer: str, upto, batch_id: int) -> None:
    """Records `upto` as the consumer's position once its write succeeded."""
    tables.write_batch(spark.createDataFrame([(consumer, upto)], StructType.fromDDL(POSITION_DDL)), positions_table, batch_id)
