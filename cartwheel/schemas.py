"""Entities of the retail model: landed fields, their kinds and validation rules.

Each feed carries four business fields in a fixed order plus the landed file
name and landing time.  The first field is the entity's own key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_CHECK = "NULL_CHECK"
VALUE_CHECK = "VALUE_CHECK"
REFERENCE = "REFERENCE"

LOAD_TS = "_load_timestamp"
SOURCE_FILE = "source_file"


@dataclass(frozen=True)
class Rule:
    """A validation rule: `check` is true for a passing row; NULL fails."""

    column: str
    error_type: str
    predicate: Callable[[], Column]
    message: str

    def check(self) -> Column:
        return self.predicate()


@dataclass(frozen=True)
class Entity:
    name: str
    feed: str
    fields: tuple[tuple[str, str], ...]  # (column, kind) in schema order
    rules: tuple[Rule, ...] = field(default=())

    @property
    def key(self) -> str:
        return self.fields[0][0]

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        return self.columns + [LOAD_TS, SOURCE_FILE]

    @property
    def validated_columns(self) -> list[str]:
        return self.columns + [LOAD_TS]

    def passes(self) -> Column:
        """True when every rule holds; a NULL rule result counts as failing."""
        cond = F.lit(True)
        for r in self.rules:
            cond = cond & F.coalesce(r.check(), F.lit(False))
        return cond


def _not_null(c: str) -> Rule:
    return Rule(c, NULL_CHECK, lambda: F.col(c).isNotNull(), f"{c} is null")


CUSTOMERS = Entity(
    "customers", "customer_feed",
    (("customer_id", "key"), ("name", "text"), ("city", "text"), ("signup_date", "date")),
    (_not_null("customer_id"), _not_null("name")),
)
PRODUCTS = Entity(
    "products", "product_feed",
    (("product_id", "key"), ("product_name", "text"), ("category", "text"), ("price", "money")),
    (_not_null("product_id"),
     Rule("price", VALUE_CHECK, lambda: F.col("price") > 0, "price is not positive")),
)
ORDERS = Entity(
    "orders", "order_feed",
    (("order_id", "key"), ("customer_id", "key"), ("order_date", "date"), ("total_amount", "money")),
    (_not_null("order_id"),
     Rule("total_amount", VALUE_CHECK, lambda: F.col("total_amount") >= 0, "total_amount is negative or missing")),
)
ORDER_ITEMS = Entity(
    "order_items", "order_item_feed",
    (("order_item_id", "key"), ("order_id", "key"), ("product_id", "key"), ("quantity", "count")),
    (Rule("quantity", VALUE_CHECK, lambda: F.col("quantity") > 0, "quantity is not positive"),),
)
USER_ACTIVITY = Entity(
    "user_activity", "activity_feed",
    (("activity_id", "key"), ("customer_id", "key"), ("activity_type", "text"), ("activity_time", "time")),
    (_not_null("activity_time"),),
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, USER_ACTIVITY)
}

# Foreign-key edges of the model: (child entity, foreign key, parent entity).
EDGES = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("user_activity", "customer_id", "customers"),
)

# Spark type of each field kind after conversion.
KIND_TYPES = {"key": "string", "text": "string", "date": "date", "time": "timestamp_ntz",
              "money": "decimal(10,2)", "count": "bigint"}


def raw_ddl(entity: str) -> str:
    e = ENTITIES[entity]
    return ", ".join(f"{c} {KIND_TYPES[k]}" for c, k in e.fields) + f", {LOAD_TS} timestamp_ntz, {SOURCE_FILE} string"


def validated_ddl(entity: str) -> str:
    e = ENTITIES[entity]
    return ", ".join(f"{c} {KIND_TYPES[k]}" for c, k in e.fields) + f", {LOAD_TS} timestamp_ntz"
