"""Deterministic identifiers, so retries and reruns produce the same ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*parts: Column | str) -> Column:
    """SHA-256 of the parts, NULL-aware: NULL and '' give different ids."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.sha2(F.to_json(F.array(*[c.cast("string") for c in cols])), 256)
