"""Salted joins to per-group aggregates, for skewed data where one key may hold much of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_ROWS_PER_SALT = 256
MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group, salting hot keys across tasks in proportion to their row counts.

    ``groups`` is a materialized table with one row per key, holding the key's row count in ``size``. Only the
    hot keys are broadcast. Each accounts for more than 1 / ``MAX_HOT_KEYS`` of all rows, which bounds their
    number.
    """
    total_rows, max_group_size = groups.agg(F.sum("size"), F.max("size")).first()
    rows_per_salt = max(MIN_ROWS_PER_SALT, (total_rows or 0) / MAX_HOT_KEYS)
    if (max_group_size or 0) <= rows_per_salt:
        return df.join(groups, list(keys), how)

    n_salts = F.ceil(F.col("size") / rows_per_salt)
    hot_keys = groups.filter(n_salts > 1).select(*keys, n_salts.alias("salts"))
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("salts", F.lit(1)))
    salted_df = df.join(F.broadcast(hot_keys), list(keys), "left").select(
        *df.columns, salt.alias("salt")
    )
    replicated_groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_groups, [*keys, "salt"], how).drop("salt")
