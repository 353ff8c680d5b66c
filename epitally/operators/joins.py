"""Joins on nullable keys and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, first, lit, nvl, xxhash64

from epitally.operators.balance import estimate_shuffle_partitions

BROADCAST_BYTES = 32 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column.

    Unless one side is broadcast, both are shuffled immediately before the join, even if already
    grouped by the keys. That is the only plan in which adaptive query execution (AQE) can split a
    skewed key.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    if how.startswith(("full", "outer", "right")):
        joined = joined.withColumns(
            {key: nvl(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, failing unless every key value occurs exactly once on each side.

    Both sides go through a single shuffle whose partition count scales with the row count. One
    aggregation then counts and pairs the rows. A null key never matches.

    Tasks buffer their output when writing to many shuffle partitions, so large inputs should
    already be split into many partitions.
    """
    sides, value_aggs = [], []
    for df, side in ((left, "_left"), (right, "_right")):
        aliases = {
            name: f"{side}_{i}" for i, name in enumerate(df.columns) if name != key
        }
        sides.append(df.withColumnsRenamed(aliases).withColumn(side, lit(True)))
        value_aggs += [
            first(alias, ignorenulls=True).alias(name)
            for name, alias in aliases.items()
        ]
    unioned = sides[0].unionByName(sides[1], allowMissingColumns=True)
    joined = (
        unioned.repartition(
            estimate_shuffle_partitions(unioned.sparkSession, unioned.count()), key
        )
        .groupBy(key)
        .agg(
            *value_aggs, count("_left").alias("_left"), count("_right").alias("_right")
        )
    )
    message = f"""concat('{key} ', nvl(string(`{key}`), 'NULL'), ' occurs ', _left,
                         ' times on the left and ', _right, ' times on the right')"""
    is_one_to_one = f"_left = 1 AND _right = 1 AND `{key}` IS NOT NULL"
    return joined.filter(f"IF({is_one_to_one}, true, raise_error({message}))").drop(
        "_left", "_right"
    )


def hint_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint that the next join of ``rows`` should be a sort-merge join.

    Spark's size estimates assume one element per array and ignore the rows added by an explode.
    It could therefore broadcast a side that is a hundred times larger than estimated.
    """
    return rows.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its JSON size fits the limit, else hint sort-merge."""
    size_bytes = df.selectExpr("nvl(sum(octet_length(to_json(struct(*)))), 0)").first()[
        0
    ]
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else hint_sort_merge_join(df)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    rows_per_salt: int = 256,
) -> DataFrame:
    """Perform a null-safe left join, salting keys that are skewed on the right side.

    AQE splits only the left side of a left join. The right rows of a skewed key are therefore
    salted by a hash of ``right_id``, and its left rows are replicated across all of its salts.
    """
    skewed_keys = (
        right.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {rows_per_salt}) AS _salts"))
        .filter("_salts > 1")
    )
    replicated_left = null_safe_join(left, skewed_keys, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0L, nvl(_salts, 1) - 1))")
    )
    salted_right = null_safe_join(right, skewed_keys, keys, "left").withColumn(
        "_salt", expr(f"pmod(xxhash64(`{right_id}`), nvl(_salts, 1))")
    )
    joined = null_safe_join(
        replicated_left,
        hint_sort_merge_join(salted_right.drop("_salts")),
        [*keys, "_salt"],
        "left",
    )
    return joined.filter(f"_salts IS NULL OR `{right_id}` IS NOT NULL").drop(
        "_salts", "_salt"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Map-side aggregation keeps hot keys from causing skew."""
    return _deduplicate_by_key(rows, keys, order_by, "min")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key; see :func:`first_per_key`."""
    return _deduplicate_by_key(rows, keys, order_by, "max")


def aggregate_by(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by a wide composite key and compute SQL aggregates over structs or arrays.

    Spark uses sort-based aggregation for these. Prepending a hash of the key lets the sort compare
    one number instead of several strings.
    """
    key_hash = xxhash64(*keys).alias("_digest")
    return rows.groupBy(key_hash, *keys).agg(*map(expr, aggregates)).drop("_digest")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    fields = ", ".join(f"`{name}`" for name in (*order_by, *value_cols))
    return aggregate_by(rows, keys, f"{agg_func}(struct({fields})) AS _row").select(
        *keys, "_row.*"
    )
