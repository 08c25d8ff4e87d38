"""A nullable key as two never-NULL columns.

Keys such as ``customer_id`` may be NULL, and NULL must match NULL when two
per-key tables are joined.  A NULL-safe join condition makes Spark shuffle
both sides on derived expressions, even when both are already partitioned by
the key from their aggregation.  Grouping by ``(key text, key is NULL)``
instead keeps every key distinct (NULL and the empty string included) and
lets the join use plain equality on columns the tables are partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN_KEY = "join_key"
JOIN_KEY_IS_NULL = "join_key_is_null"
JOIN_COLUMNS = (JOIN_KEY, JOIN_KEY_IS_NULL)


def null_safe_key(key: Column) -> list[Column]:
    """The two join columns for ``key``."""
    return [F.coalesce(key, F.lit("")).alias(JOIN_KEY), key.isNull().alias(JOIN_KEY_IS_NULL)]


def key_from_join_columns(name: str) -> Column:
    """The original key back from the two join columns."""
    return F.when(F.col(JOIN_KEY_IS_NULL), F.lit(None).cast("string")).otherwise(F.col(JOIN_KEY)).alias(name)


def with_join_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the two join columns for ``key`` in front."""
    return df.select(*null_safe_key(F.col(key)), *df.columns)
