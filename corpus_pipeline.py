"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet and read
back by the next stage, which avoids recomputation and survives executor loss.

Every stage processes full texts, accepts empty input, and treats a row with a null id like any
other, except that it ranks last in tie-breaks. Extra columns pass through all stages but the last,
regardless of their names. Duplicate rows are treated alike until near-deduplication keeps one.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from labqc.errors import InputError
from labqc.llm.decontamination import remove_contaminated
from labqc.llm.language_id import filter_by_language, train_language_filters
from labqc.llm.line_dedup import remove_repeated_lines
from labqc.llm.packing import pack_documents
from labqc.llm.simhash import remove_near_duplicates
from labqc.session import build_session
from labqc.sources.storage import Storage, save_replacing
from labqc.sources.tables import Tables
from labqc.sources.workspace import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the ``lang`` labels and drop texts that match no known language.

    Null texts and texts with no letters are dropped. If no row has a label, all rows are dropped.
    """
    return filter_by_language(docs, train_language_filters(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping the first, and drop documents left empty by this.

    Texts that were already null or empty are kept. ``n_chars`` is recomputed if present.
    """
    deduplicated_df = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Null and blank texts form one group."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null texts are kept."""
    return remove_contaminated(docs, Tables(spark, sf_dir).read_as_stored("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into sequences, returning one row per document chunk with its token ids.

    A null text is encoded as just the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's table appears in ``output_dir`` (by default a new shared directory) only once it is
    complete. Existing stage output is an error unless ``resume`` is set. Resuming assumes that the
    output is from an interrupted run on the same input, and restarts at the first incomplete stage.
    """
    output_root = resolve_output_dir(spark, output_dir)
    storage = Storage(spark)
    if not resume and any(
        storage.exists(f"{output_root}/{name}") for name, _ in STAGES
    ):
        raise InputError(
            f"{output_root} holds an earlier run: resume it, or choose another folder"
        )
    docs = Tables(spark, sf_dir).read_as_stored("documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        resume = resume and storage.is_complete(path)
        if not resume:
            save_replacing(
                spark, stage(spark, docs, sf_dir).write.format("parquet"), path
            )
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are complete"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        run(spark, args.data_dir, args.output_dir, args.resume)
    except InputError as error:
        parser.error(str(error))
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output_dir}/{name}").count())


if __name__ == "__main__":
    main()
