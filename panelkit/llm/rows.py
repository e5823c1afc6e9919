"""Helpers for building document keys and passing input columns through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, crc32, isnull, lit, row_number, struct, xxhash64

from panelkit.functions.columns import ColumnOrName, as_column


def wrap_rows(df: DataFrame, **temp_columns: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns``, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *_alias_columns(temp_columns))


def unwrap_rows(wrapped_df: DataFrame, **new_columns: ColumnOrName) -> DataFrame:
    """Flatten the ``row`` struct in field order, replacing or appending columns from ``new_columns``."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    return wrapped_df.select(
        *(columns | dict(zip(new_columns, _alias_columns(new_columns)))).values()
    )


def _alias_columns(columns: dict[str, ColumnOrName]) -> list[Column]:
    return [as_column(column).alias(name) for name, column in columns.items()]


def digest(value: ColumnOrName) -> Column:
    """Return a 128-bit hash, as a (``high``, ``low``) struct, to shuffle in place of a large value."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def document_key(
    doc_id: ColumnOrName = "doc_id", text_hash: ColumnOrName | None = None
) -> Column:
    """Build a composite document key that handles duplicate or null ids. Keys sort by id, nulls last."""
    key = struct(
        isnull(doc_id), doc_id, xxhash64("text") if text_hash is None else text_hash
    )
    # Match the exact type of a checkpointed key so that joins avoid a cast and the extra shuffle it causes.
    return key.cast("struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one wrapped row per ``document`` key, partitioned by that key.

    Among rows with the same id and text, keep the one whose other columns sort first when cast to string.
    Spark drops these duplicates within each input split before the shuffle.
    """
    tiebreaker = col("row").dropFields("text").cast("string")
    rank = row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    return (
        wrap_rows(docs, document=document_key())
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
