"""Column expression helpers."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Replace nulls in a text column with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would run per element."""
    # Aggregating an empty array binds the initial value without building an array, as ``transform`` would.
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def large_literal(value: object, data_type: str) -> Column:
    """Build a literal that the optimizer sees as one node. ``F.lit`` would create a node per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def concat_bytes(segments: Column) -> Column:
    """Concatenate an array of strings, which need not be valid UTF-8, into one binary value."""
    return F.array_join(segments, "").cast("binary")
