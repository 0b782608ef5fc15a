"""Shared helpers for the document table that operators take as input.

Operators require ``doc_id`` and ``text`` and ignore all other columns, whatever their names. A
document is identified by its id and text together: rows with the same or a null id but different
texts are distinct documents, and rows that match on both are duplicates of one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from labqc.operators.joins import estimate_size_bytes

# All keys share this type, because casting a join key would shuffle that side again.
KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, digest: bigint>"
# Below the first size, task overhead outweighs the gain. Below the second, files are rarely split.
MIN_TASK_BYTES = 256 * 1024
UNSPLIT_TASK_BYTES = 4 * 1024 * 1024


def doc_id() -> Column:
    """Return the ``doc_id`` column as a bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> Column:
    """Return a compact key that identifies a document and sorts by id, nulls last."""
    digest = xxhash64(coalesce(col("text").cast("string"), lit("")))
    return struct(isnull("doc_id"), doc_id(), digest).cast(KEY_TYPE).alias("key")


def texts(docs: DataFrame) -> DataFrame:
    """Select only the normalised ``doc_id`` and ``text`` columns."""
    return docs.select(doc_id(), text())


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    return docs.select(document_key(), struct("*").alias("row"))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one terminator byte per text."""
    (total_bytes,) = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()
    return total_bytes or 0


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its files are too small to use all cores, else return it unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * UNSPLIT_TASK_BYTES
        else df
    )
