"""Document keys that are stable across shuffles, and helpers for joining results to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunsieve.files import ManagedFolder
from sunsieve.workspace import get_shared_dir, stage_as_parquet

KEY = ["doc", "tag"]

Materializer = Callable[[DataFrame, str], DataFrame]

_NULL_ID_SENTINEL = 2**63 - 1
_MATERIALIZE_CONF_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def select_keyed_docs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the document key, the text and ``columns``. The key and text are never null.

    ``doc`` is the id, and ``tag`` distinguishes different texts with the same id. The key is
    derived from the row's content, so it is deterministic across scans and task retries.
    """
    return docs.select(
        *_key_columns(), F.coalesce("text", F.lit("")).alias("text"), *columns
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]] | None = None,
    once: bool = False,
) -> DataFrame:
    """Left-join ``docs`` to ``results``, which must have at most one row per document key.

    If given, ``derive_columns`` maps the result struct (null if unmatched) to the columns to add.
    If ``once`` is true, the output is deduplicated by document key.
    """
    *join_key, result_col = (
        unique_column_name(docs, name) for name in (*KEY, "result")
    )
    keyed_docs = docs.withColumns(dict(zip(join_key, _key_columns())))
    if once:
        row_number = F.row_number().over(
            Window.partitionBy(*join_key).orderBy(*join_key)
        )
        keyed_docs = (
            keyed_docs.withColumn(result_col, row_number)
            .filter(F.col(result_col) == 1)
            .drop(result_col)
        )
    fields = [name for name in results.columns if name not in KEY]
    result_structs = results.select(*KEY, F.struct(*fields)).toDF(*join_key, result_col)
    new_columns = (
        derive_columns(F.col(result_col))
        if derive_columns
        else {name: F.col(result_col)[name] for name in fields}
    )
    return (
        keyed_docs.join(result_structs, join_key, "left")
        .withColumns(dict(new_columns))
        .drop(*join_key, result_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns.

    The fields go through a generator so that filter pushdown cannot evaluate the struct twice.
    """
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", F.inline(F.array(temp_col))).drop(temp_col)


def wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the original row as a ``given`` struct that no operator modifies."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the id string, modulo ``num_folds``, is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    Downstream stages then survive executor loss, and upstream stages no longer use disk space.
    """
    conf = df.sparkSession.conf
    overridden_keys = [
        key for key in _MATERIALIZE_CONF_KEYS if conf.get(key) == "false"
    ]
    try:
        for key in overridden_keys:
            conf.set(key, "true")
        return stage_as_parquet(df, label)
    finally:
        for key in overridden_keys:
            conf.set(key, "false")


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    folder = ManagedFolder(spark, get_shared_dir(spark), "interim")
    try:
        yield lambda df, label: materialize(df, f"{folder.name}/{label}")
    finally:
        folder.discard()


def _key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("tag"),
    ]
