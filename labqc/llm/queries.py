"""Queries that run each operator with its default parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from labqc.llm.decontamination import flag_contamination
from labqc.llm.language_id import identify_languages, train_language_filters
from labqc.llm.language_model import score_documents, train_language_model
from labqc.llm.line_dedup import dedup_lines
from labqc.llm.neighbours import build_vector_index, nearest_neighbours
from labqc.llm.packing import pack_documents
from labqc.llm.simhash import near_duplicate_groups
from labqc.llm.token_files import read_token_files, write_token_files
from labqc.sources.tables import Tables
from labqc.sources.workspace import resolve_output_dir

NUM_FOLDS = 5
LANGUAGE_ID_FOLD = 0
LANGUAGE_MODEL_FOLD = 1
QUERY_ID_MODULUS = 20


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's start offset, token count and checksum."""
    token_dir = resolve_output_dir(spark, output_dir)
    write_token_files(_read_documents(spark, data_dir), token_dir)
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans from each document if they occur earlier in the corpus."""
    return dedup_lines(_read_documents(spark, data_dir))


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on four of five folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(LANGUAGE_MODEL_FOLD)
    model = train_language_model(
        docs.filter(~is_held_out), resolve_output_dir(spark, output_dir)
    )
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    return pack_documents(_read_documents(spark, data_dir)).select(
        "doc_id", "start", "length", _ids_crc32(), "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or reparameterized."""
    benchmark = Tables(spark, data_dir).read_as_stored("benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark)


def nearest_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    vectors = Tables(spark, data_dir).read_as_stored("embeddings")
    index = build_vector_index(vectors, output_dir)
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), index
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on four of five folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(LANGUAGE_ID_FOLD)
    filters = train_language_filters(docs.filter(~is_held_out))
    return identify_languages(docs, filters).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_as_stored("documents")


def _is_held_out(fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to ``fold``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % NUM_FOLDS)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")
