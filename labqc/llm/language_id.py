"""Language identification based on per-language sets of character n-grams.

Each language has a Bloom filter of its n-grams. The filters are bit-sliced: each position holds one
bit per language, so a bitwise AND over an n-gram's positions tests all languages at once.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from labqc.errors import InputError
from labqc.llm import files
from labqc.llm.batches import (
    Batches,
    iter_blocks,
    iter_groups,
    map_batches,
    combine_hashes,
    distribute_library,
)
from labqc.llm.documents import doc_id, repartition_if_small, text
from labqc.operators.ordering import top_per_key
from labqc.sources.storage import Storage
from labqc.sources.workspace import pin

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4
# An n-gram is added to a language's filter if its frequency in that language is at least this
# fraction of its highest frequency in any language.
MIN_RELATIVE_FREQUENCY = 0.25
FILTER_BITS = 2**22
NUM_HASHES = 3
MIN_SCORE = 0.5
BLOCK_BYTES = 256 * 1024

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, most common language first, packed eight per ``slices`` row."""

    languages: Sequence[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best-matching language and the fraction of its n-grams that match."""
        symbols, text_indices = _extract_symbols(texts)
        hits = np.zeros((len(texts), len(self.slices), 8))
        totals = np.zeros((len(texts), 1))
        for hashes, rows in _hash_ngrams(symbols, text_indices):
            positions = _bloom_positions(hashes)
            totals[:, 0] += np.bincount(rows, minlength=len(texts))
            for i, bit_slice in enumerate(self.slices):
                masks = np.bitwise_and.reduce(
                    [bit_slice.take(position) for position in positions]
                )
                mask_counts = np.bincount(rows << 8 | masks, minlength=len(texts) << 8)
                hits[:, i] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE

        fp_rates = self.false_positive_rates
        hit_rates = hits.reshape(len(texts), -1)[:, : len(fp_rates)] / np.maximum(
            totals, 1
        )
        corrected = np.column_stack(
            [(hit_rates - fp_rates) / (1 - fp_rates), np.full(len(texts), -np.inf)]
        )
        best = np.where(totals[:, 0] > 0, corrected.argmax(axis=1), len(fp_rates))
        scores = corrected[np.arange(len(texts)), best].clip(0, 1)
        return np.array([*self.languages, UNDETERMINED], object)[best], scores


def train_language_filters(
    docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageFilters:
    """Train filters on ``text`` and ``lang``, with up to ``sample_per_language`` texts each.

    The sample consists of the distinct texts with the lowest hashes, without truncation. Rows with
    no language label or no letters are ignored. N-grams that are comparatively rare in a language,
    such as those from quotations or mislabelled texts, are excluded from its filter. The filters
    take 4 MiB per eight languages.
    """

    def count_ngrams(batches: Batches) -> Batches:
        for language, group in iter_groups(batches, "language"):
            for block in iter_blocks(group, block_bytes=BLOCK_BYTES):
                for hashes, _ in _hash_ngrams(
                    *_extract_symbols(block["text"].to_pylist())
                ):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    positions = pa.array(
                        np.transpose(_bloom_positions(ngrams)).tolist(),
                        pa.list_(pa.int64()),
                    )
                    columns = [np.full(len(ngrams), language), positions, counts]
                    yield pa.record_batch(columns, ["language", "slots", "count"])

    languages, sample = _sample_per_language(docs, sample_per_language)
    counts = map_batches(
        sample, count_ngrams, "language long, slots array<long>, count long"
    )
    counts = pin(counts.groupBy("slots", "language").agg(F.sum("count").alias("count")))
    totals = dict(counts.groupBy("language").sum("count").collect())
    language_total = _lookup_by_language(
        [totals.get(i, 1) for i in range(len(languages))]
    )
    frequencies = counts.withColumn("use", col("count") / language_total)
    frequencies = frequencies.withColumn(
        "most", F.max("use").over(Window.partitionBy("slots"))
    )
    frequent_ngrams = frequencies.filter(
        col("use") >= MIN_RELATIVE_FREQUENCY * col("most")
    )

    bits = frequent_ngrams.select("language", explode("slots").alias("slot"))
    # Spark's bitmap functions are 1-based. In total, the bitmaps are no larger than the filters.
    bitmaps = bits.groupBy("language", bitmap_bucket_number(col("slot") + 1) - 1).agg(
        bitmap_construct_agg(bitmap_bit_position(col("slot") + 1))
    )
    slices = np.zeros((-(-len(languages) // 8), FILTER_BITS), np.uint8)
    set_bit_counts = np.zeros(len(languages))
    for language, bucket, bitmap in bitmaps.collect():
        flags = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        slices[language // 8].reshape(-1, len(flags))[bucket] |= flags << language % 8
        set_bit_counts[language] += np.count_nonzero(flags)
    return LanguageFilters(
        languages, slices, (set_bit_counts / (FILTER_BITS + 1)) ** NUM_HASHES
    )


def save_language_filters(
    spark: SparkSession, filters: LanguageFilters, path: str
) -> None:
    """Save the filters to a single file for later use on unlabelled corpora."""
    arrays = {
        "languages": np.frombuffer(
            json.dumps(list(filters.languages)).encode(), np.uint8
        ),
        "slices": filters.slices.ravel(),
        "rates": filters.false_positive_rates,
    }
    with Storage(spark).replacing(path) as temp_path:
        files.write_arrays(temp_path, arrays)


def load_language_filters(spark: SparkSession, path: str) -> LanguageFilters:
    """Load filters written by ``save_language_filters``."""
    arrays = files.read_arrays(files.qualified(spark, path))
    languages = json.loads(arrays["languages"].tobytes())
    return LanguageFilters(
        languages, arrays["slices"].reshape(-1, FILTER_BITS), arrays["rates"]
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based on its full text.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for
    false positives. Ties go to the more common language. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the filters contain no languages. Duplicate rows and
    rows with a null id each get a result. Empty input returns no rows. Extra columns are ignored.
    """
    rows = repartition_if_small(docs.select("doc_id", "text"))
    return rows.select(doc_id(), _predict_language(docs, filters)).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    rows = repartition_if_small(docs).select(
        struct("*").alias("row"), _predict_language(docs, filters)
    )
    is_target_language = col("prediction.lang_pred").isin(
        *(languages or filters.languages)
    )
    return rows.filter(
        is_target_language & (col("prediction.score") >= min_score)
    ).select("row.*")


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    distribute_library(docs.sparkSession)
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        blocks = iter_blocks(
            [pa.record_batch({"text": texts})], block_bytes=BLOCK_BYTES
        )
        predictions = [
            broadcast_filters.value.predict(block["text"].to_pylist())
            for block in blocks
        ]
        columns = [
            pa.array(np.concatenate(column))
            for column in zip(*predictions, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text()).alias("prediction")


def _sample_per_language(
    docs: DataFrame, sample_size: int
) -> tuple[list[str], DataFrame]:
    """Return the languages, most common first, and sampled texts sorted by ``language`` index."""
    labelled = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    rows = labelled.select(
        col("lang").cast("string"), "text", hash_fraction.alias("draw")
    )
    text_counts = rows.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    text_counts = dict(
        text_counts.orderBy(desc("texts"), "lang").take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} different values")

    language_index = (
        array_position(lit(list(text_counts)).cast("array<string>"), col("lang")) - 1
    )
    # Pre-sample with a safety margin so most of a language's rows never reach its ranking task.
    sample_rate = _lookup_by_language(
        [1.5 * sample_size / max(count, 1) for count in text_counts.values()]
    )
    candidates = rows.select(language_index.alias("language"), "text", "draw").filter(
        col("draw") < sample_rate
    )
    sample = top_per_key(
        candidates.distinct(), ["language"], ["draw", "text"], sample_size, "place"
    )
    return list(text_counts), sample.select("language", text()).sortWithinPartitions(
        "language"
    )


def _lookup_by_language(values: Sequence[float]) -> Column:
    return lit(values).cast("array<double>")[col("language").cast("int")]


def _extract_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-case letter code points, with 0 at word boundaries, and their text indices."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_indices = np.repeat(np.arange(len(padded)), list(map(len, padded)))
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    # Keep a text's leading 0 only if the text contains a letter.
    keep_mask[
        np.searchsorted(
            text_indices, np.flatnonzero(np.bincount(text_indices[is_letter]))
        )
    ] = True
    return (code_points * is_letter)[keep_mask].astype(np.uint64), text_indices[
        keep_mask
    ]


def _hash_ngrams(
    symbols: np.ndarray, text_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and text indices for each length, skipping n-grams that span texts."""
    hashes = np.ones(len(symbols) + 1, np.uint64)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = combine_hashes(hashes[:-1], symbols[offset:])
        same_text = text_indices[: len(hashes)] == text_indices[offset:]
        yield hashes[same_text].view(np.int64), text_indices[offset:][same_text]


def _bloom_positions(hashes: np.ndarray) -> list[np.ndarray]:
    stride = hashes >> 32 | 1
    return [hashes + probe * stride & FILTER_BITS - 1 for probe in range(NUM_HASHES)]
