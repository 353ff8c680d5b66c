"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    transform,
    unhex,
)

from epitally.llm.arrays import SLICE_BYTES, release_memory, iter_text_slices
from epitally.session import materialize, session_settings, work_folder

MaterialiseFn = Callable[[DataFrame], DataFrame]

BROADCAST_BYTES = 32 << 20
_NARROW_ROWS_PER_TASK = 1_000_000

# Once a result is written to shared storage, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` for use as a join key."""
    return unhex(sha2(text, 256))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often a lambda uses it."""
    return transform(array(value), lambda x: func(x))[0]


def text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on about ``limit`` bytes of its first column at once."""

    def apply_in_slices(*columns):
        slices = iter_text_slices(columns[0], limit)
        result = pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )
        release_memory()
        return result

    return arrow_udf(apply_in_slices, return_type)


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def join_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, matching ``key`` against the lookup's first column.

    The remaining lookup columns replace any columns of the same name in ``rows``. If ``lookup_df``
    is materialised, adaptive query execution can split skewed join keys.
    """
    key_col = unused_column_name(rows, "key")
    keyed_df = rows.withColumn(key_col, key).drop(*lookup_df.columns[1:])
    return keyed_df.join(
        lookup_df.withColumnRenamed(lookup_df.columns[0], key_col), key_col, how
    ).drop(key_col)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and delete its shuffle files."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows.select("*"))


def checkpoint_and_coalesce(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_rows`, but coalesce small partitions so each task reads several.

    The shuffle partition count is sized for the full corpus, far too high when few rows remain.
    """
    df = checkpoint_rows(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, df.coalesce(cores).count() // _NARROW_ROWS_PER_TASK))


def materialise_to_disk(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`checkpoint_rows`, but write wide rows to a new directory as compressed Parquet."""
    spark = rows.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterialiseFn]:
    """Yield a :func:`materialise_to_disk` wrapper whose temporary directory is deleted on exit."""
    scratch_dir = work_folder(spark, "scratch")
    table_ids = count()
    try:
        yield lambda rows: materialise_to_disk(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            path, True
        )


def broadcast_if_small(materialised_df: DataFrame, row_bytes: int) -> DataFrame:
    """Count fixed-size rows and hint a broadcast join if they fit, otherwise a sort-merge join."""
    can_broadcast = materialised_df.count() * row_bytes <= BROADCAST_BYTES
    return materialised_df.hint("broadcast" if can_broadcast else "merge")
