"""An n-gram language model trained on a full corpus and stored as sharded Elias-Fano tries.

The model uses interpolated absolute discounting. For a context ``h`` with count ``c(h)`` and
``f(h)`` distinct following tokens, where ``h'`` is ``h`` without its first word::

    P(w | h) = max(c(hw) - D, 0) / c(h)  +  D f(h) / c(h) * P(w | h')
    P(w)     = (c(w) + 0.5) / (N + 0.5 (V + 1))

The first term is the n-gram's *discounted probability* and the factor is the context's *backoff
weight*. Both are quantised to integers on a log scale. An n-gram with ``c <= D`` has discounted
probability 0 and backoff weight 1, just like an unseen one, so it can be pruned. Words are
identified by their 64-bit hashes.

No task loads the whole model. N-grams are shuffled to their shard for both counting and lookup,
and the result is independent of the shard count and the partitioning.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, pmod, xxhash64

from labqc.llm import files
from labqc.llm.batches import (
    BLOCK_BYTES,
    Batches,
    iter_blocks,
    from_binary_array,
    iter_groups,
    map_batches,
    sizes_to_offsets,
    to_binary_array,
)
from labqc.llm.documents import repartition_if_small, count_text_bytes, texts
from labqc.llm.ngram_trie import NgramTrie, Nodes, encode_trie
from labqc.llm.ngrams import (
    ROOT_KEY,
    ShardLayout,
    factorize_keys,
    extract_ngrams,
    serialize_records,
    build_shard_messages,
    plan_layout,
    prefix_keys,
    choose_shard_bytes,
    deserialize_records,
)
from labqc.operators.joins import shuffle_partitions
from labqc.session import settings_applied
from labqc.sources.storage import Storage
from labqc.sources.workspace import pin

NGRAM_ORDER = 3
DISCOUNT = 1.0
STEPS_PER_DECADE = 128
# Hot prefixes (a few per shard) are broadcast to every task. Past this cap, shards grow instead.
MAX_SHARDS = 2**20
SCORING_PASSES = 3
MISSING_PROBABILITY = np.iinfo(np.int16).min
# Shard messages are large rows, and shuffle files can be deleted once their job finishes.
JOB_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

HOT_PREFIX_FIELDS = ["key", "parent", "count", "followers"]
HOT_PREFIX_TYPE = pa.struct(dict.fromkeys(HOT_PREFIX_FIELDS, pa.int64()))
SHARD_MANIFEST_SCHEMA = pa.schema(
    {"shard": pa.int64(), "name": pa.string(), "crown": pa.list_(HOT_PREFIX_TYPE)}
)
SHARD_MESSAGE_SCHEMA = "block long, shard long, payload binary"
BLOCK_HEADER_SCHEMA = pa.schema({"doc_id": pa.int64(), "route": pa.binary()})
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Maps each 16-bit quantised log value to its ratio. ``MISSING_PROBABILITY`` maps to effectively 0.
_DEQUANTIZATION_TABLE = 10.0 ** (np.arange(2**16).astype(np.int16) / STEPS_PER_DECADE)


@dataclass(frozen=True)
class LanguageModel:
    """A model's shard locations and the exact statistics of its hot prefixes (``layout.crown``)."""

    folder: str
    order: int
    discount: float
    layout: ShardLayout
    shard_files: dict[int, str]
    crown_counts: np.ndarray
    crown_followers: np.ndarray

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including one end token per text."""
        return int(self.crown_counts[self.layout.crown.get_loc(ROOT_KEY)])

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens."""
        return int(self.crown_followers[self.layout.crown.get_loc(ROOT_KEY)])

    @property
    def answer_type(self) -> np.dtype:
        """The dtype of a lookup result: first-word count and quantised weights for each prefix."""
        quantized_field = ("<i2", (self.order - 1,))
        return np.dtype(
            [
                ("count", "<i8"),
                ("backoffs", *quantized_field),
                ("shares", *quantized_field),
            ]
        )


def train_language_model(
    docs: DataFrame,
    model_dir: str,
    order: int = NGRAM_ORDER,
    discount: float = DISCOUNT,
    shard_bytes: int | None = None,
) -> LanguageModel:
    """Count all n-grams in the corpus and write the model to a new directory, ``model_dir``.

    One shard is built per ``shard_bytes`` of text (by default derived from the corpus size), and a
    task needs about 30 times that in memory. Every row is counted in full, including duplicates and
    very long texts. A null or blank text counts as one end token. Empty input produces an empty
    model that scores every text as 0. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be positive, and the discount above 0 and at most 1"
        )
    spark = docs.sparkSession
    corpus = repartition_if_small(texts(docs).select("text"))
    root = files.qualified(spark, model_dir)
    corpus_bytes = count_text_bytes(docs)
    shard_bytes = shard_bytes or choose_shard_bytes(corpus_bytes)
    num_shards = min(math.ceil(corpus_bytes / shard_bytes), MAX_SHARDS) or 1
    block_bytes = max(shard_bytes, BLOCK_BYTES)

    def emit_partial_counts(batches: Batches) -> Batches:
        for block in iter_blocks(batches, block_bytes=block_bytes):
            ngrams, _ = extract_ngrams(block["text"], order)
            keys = prefix_keys(ngrams)
            codes, unique_rows = factorize_keys(keys[-1])
            records = np.column_stack(
                [ngrams[unique_rows], np.bincount(codes).astype(np.uint64)]
            )
            yield pa.record_batch(
                build_shard_messages(
                    records, layout.value.route([k[unique_rows] for k in keys])
                )
            )

    def build_shards(batches: Batches) -> Batches:
        for shard, group in iter_groups(batches, "shard"):
            payloads = pa.concat_arrays([batch["payload"] for batch in group])
            prefix_counts = _count_prefixes(
                np.concatenate(deserialize_records(payloads, ("u8", (order + 1,)))),
                layout.value,
            )
            file_name = files.unique_attempt_name(f"shard-{shard:07d}") + ".trie"
            files.write(
                f"{root}/{file_name}",
                encode_trie(_build_smoothed_levels(prefix_counts, discount)),
            )
            entry = {
                "shard": shard,
                "name": file_name,
                "crown": _count_hot_prefixes(prefix_counts),
            }
            yield pa.RecordBatch.from_pylist([entry], SHARD_MANIFEST_SCHEMA)

    with settings_applied(spark, JOB_SETTINGS):
        layout = spark.sparkContext.broadcast(
            plan_layout(corpus, order, num_shards, block_bytes)
        )
        partial_counts = map_batches(
            corpus, emit_partial_counts, "shard long, payload binary"
        )
        counts_by_shard = partial_counts.repartition("shard").sortWithinPartitions(
            "shard"
        )
        map_batches(counts_by_shard, build_shards, SHARD_MANIFEST_SCHEMA).write.parquet(
            f"{root}/shards"
        )
    settings = {
        "order": order,
        "discount": discount,
        "shards": num_shards,
        "block_bytes": block_bytes,
    }
    Storage(spark).write_text(f"{root}/model.json", json.dumps(settings))
    return load_language_model(spark, root)


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a saved model, aggregating hot prefix statistics across shards."""
    root = files.qualified(spark, model_dir)
    settings = json.loads(Storage(spark).read_text(f"{root}/model.json"))
    manifest = spark.read.parquet(f"{root}/shards")
    partial_counts = manifest.select(inline("crown"))
    totals = partial_counts.groupBy("key", "parent").agg(
        *(F.sum(c).alias(c) for c in ("count", "followers"))
    )
    hot_prefixes = totals.toArrow().to_pandas().set_index("key")
    hot_prefixes = hot_prefixes.reindex(
        hot_prefixes.index.union([ROOT_KEY]), fill_value=0
    )
    # Followers that are themselves hot prefixes span many shards, so no shard has counted them.
    hot_followers = (
        hot_prefixes["parent"].value_counts().reindex(hot_prefixes.index, fill_value=0)
    )
    return LanguageModel(
        folder=root,
        order=settings["order"],
        discount=settings["discount"],
        layout=ShardLayout(
            settings["shards"], hot_prefixes.index, settings["block_bytes"]
        ),
        shard_files=dict(manifest.select("shard", "name").collect()),
        crown_counts=hot_prefixes["count"].to_numpy(),
        crown_followers=(hot_prefixes["followers"] + hot_followers).to_numpy(),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, passes: int = SCORING_PASSES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    ``n_tokens`` counts the words plus the end token, ``n_known`` counts those seen in training, and
    ``base_score`` is the unigram score. Documents are split evenly over ``passes`` passes, which
    reduces peak shuffle disk usage by that factor.

    A null or blank text counts as one end token, and long texts are not truncated. Duplicate rows
    and rows with a null id are all scored. Empty input returns no rows. Extra columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    # If there are more tasks than shards, salt the key so several tasks read the same shard.
    salt = pmod(
        F.hash("block"), math.ceil(shuffle_partitions(spark) / model.layout.shards)
    )

    def run_scoring_pass(pass_index: int) -> DataFrame:
        rows = texts(docs.where(pmod(xxhash64("doc_id"), passes) == pass_index))
        # Sort so that block boundaries are deterministic across task retries.
        rows = repartition_if_small(rows).sortWithinPartitions("doc_id", "text")
        requests = map_batches(
            rows,
            lambda batches: _build_lookup_requests(batches, broadcast_model.value),
            SHARD_MESSAGE_SCHEMA,
        )
        requests = requests.repartition("shard", salt).sortWithinPartitions("shard")
        responses = map_batches(
            requests,
            lambda batches: _process_lookup_requests(batches, broadcast_model.value),
            SHARD_MESSAGE_SCHEMA,
        )
        responses = responses.repartition("block").sortWithinPartitions(
            "block", "shard"
        )
        return pin(
            map_batches(
                responses,
                lambda batches: _aggregate_scores(batches, broadcast_model.value),
                SCORES_SCHEMA,
            )
        )

    with settings_applied(spark, JOB_SETTINGS):
        return reduce(DataFrame.unionByName, map(run_scoring_pass, range(passes)))


def _quantize_log(values: np.ndarray) -> np.ndarray:
    """Quantise positive values on a log scale, where division becomes subtraction."""
    return np.rint(np.log10(np.where(values > 0, values, 1)) * STEPS_PER_DECADE).astype(
        np.int64
    )


class _PrefixCounts(NamedTuple):
    """Counts for a shard's distinct prefixes of a single length."""

    keys: np.ndarray
    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    in_crown: np.ndarray


def _count_prefixes(records: np.ndarray, layout: ShardLayout) -> list[_PrefixCounts]:
    """Sum ``(*words, count)`` records by prefix, for each length from 0 to ``order + 1``."""
    ngrams = records[:, :-1]
    weights = records[:, -1].astype(np.float64)
    total = np.array([int(weights.sum())])
    zero = np.zeros(1, np.int64)
    prefix_counts = [
        _PrefixCounts(np.array([ROOT_KEY]), zero, zero, total, np.ones(1, bool))
    ]
    parents = np.zeros(len(ngrams), np.int64)
    for words, keys in zip(ngrams.T, prefix_keys(ngrams), strict=True):
        codes, unique_rows = factorize_keys(keys)
        counts = np.bincount(codes, weights).astype(np.int64)
        is_hot = layout.crown.get_indexer(keys[unique_rows]) >= 0
        prefix_counts.append(
            _PrefixCounts(
                keys[unique_rows],
                parents[unique_rows],
                words[unique_rows],
                counts,
                is_hot,
            )
        )
        parents = codes
    return [*prefix_counts, _PrefixCounts(*(field[:0] for field in prefix_counts[-1]))]


def _build_smoothed_levels(
    prefix_counts: list[_PrefixCounts], discount: float
) -> list[Nodes]:
    """Build a shard's trie levels with discounted probabilities and backoff weights.

    Unigrams store their raw count in place of a probability. The global count of a hot prefix is
    not known yet, so probabilities conditioned on it are left unnormalised.
    """
    levels = []
    retained_indices = np.zeros(1, np.int64)
    for parent_level, level, child_level in zip(
        prefix_counts, prefix_counts[1:], prefix_counts[2:], strict=False
    ):
        keep_mask = level.counts > (discount if levels else 0)
        parents = level.parents[keep_mask]
        counts = level.counts[keep_mask]
        followers = np.bincount(child_level.parents, minlength=len(keep_mask))[
            keep_mask
        ]
        divisors = np.where(
            parent_level.in_crown[parents], 1, parent_level.counts[parents]
        )
        log_probs = (
            _quantize_log(counts - discount) - _quantize_log(divisors)
            if levels
            else counts
        )
        backoffs = np.where(
            followers > 0,
            _quantize_log(discount * followers) - _quantize_log(counts),
            0,
        )
        levels.append(
            Nodes(
                retained_indices[parents], level.words[keep_mask], [log_probs, backoffs]
            )
        )
        retained_indices = np.cumsum(keep_mask) - 1
    return levels


def _count_hot_prefixes(prefix_counts: list[_PrefixCounts]) -> list[dict[str, int]]:
    """Return each hot prefix's count and number of non-hot followers within one shard."""
    records, parent_keys = [], np.zeros(1, np.int64)
    for level, child_level in pairwise(prefix_counts):
        followers = np.bincount(
            child_level.parents[~child_level.in_crown], minlength=len(level.keys)
        )
        columns = (level.keys, parent_keys[level.parents], level.counts, followers)
        table = pa.table(
            [column[level.in_crown] for column in columns], HOT_PREFIX_FIELDS
        )
        records += table.to_pylist()
        parent_keys = level.keys
    return records


def _build_lookup_requests(batches: Batches, model: LanguageModel) -> Batches:
    """Yield each block's per-shard n-gram requests, plus a header with a negative shard id."""
    blocks = iter_blocks(batches, block_bytes=model.layout.block_bytes)
    for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        ngrams, offsets = extract_ngrams(block["text"], model.order)
        shard_ids = model.layout.route(prefix_keys(ngrams))
        header = pa.record_batch(
            [block["doc_id"], to_binary_array(shard_ids, offsets)], BLOCK_HEADER_SCHEMA
        )
        header_message = {
            "shard": [-1 - block_id],
            "payload": [header.serialize().to_pybytes()],
        }
        for messages in (header_message, build_shard_messages(ngrams, shard_ids)):
            yield pa.record_batch(
                {"block": np.full(len(messages["shard"]), block_id), **messages}
            )


def _process_lookup_requests(batches: Batches, model: LanguageModel) -> Batches:
    """Replace the n-grams in each request with the lookup results from their shard."""
    for shard, group in iter_groups(batches, "shard"):
        if shard < 0:
            yield from group
            continue
        file_name = model.shard_files.get(shard)
        trie = (
            NgramTrie(files.read_buffer(f"{model.folder}/{file_name}"))
            if file_name
            else None
        )
        for batch in group:
            requests = deserialize_records(batch["payload"], ("u8", (model.order,)))
            results = _lookup_ngrams(np.concatenate(requests), trie, model)
            bounds = pairwise(sizes_to_offsets(list(map(len, requests))))
            payloads = pa.array(
                [serialize_records(results[start:stop]) for start, stop in bounds]
            )
            yield batch.drop_columns("payload").append_column("payload", payloads)


def _lookup_ngrams(
    ngrams: np.ndarray, trie: NgramTrie | None, model: LanguageModel
) -> np.ndarray:
    log_probs = np.full((model.order, len(ngrams)), MISSING_PROBABILITY, np.int64)
    log_probs[0], backoffs = 0, np.zeros(log_probs.shape, np.int16)
    for depth, (rows, values) in enumerate(trie.look_up(ngrams) if trie else ()):
        log_probs[depth, rows], backoffs[depth, rows] = values

    rows = np.arange(len(ngrams))
    log_divisors = np.zeros(len(ngrams), np.int64)
    for depth, keys in enumerate(prefix_keys(ngrams)):
        hot_indices = model.layout.crown.get_indexer(keys[rows])
        hot_rows = rows[hot_indices >= 0]
        hot_indices = hot_indices[hot_indices >= 0]
        counts = model.crown_counts[hot_indices]
        followers = model.crown_followers[hot_indices]
        log_discounted = np.where(
            counts > model.discount,
            _quantize_log(counts - model.discount),
            MISSING_PROBABILITY,
        )
        log_probs[depth, hot_rows] = log_discounted if depth else counts
        log_probs[depth, rows] -= log_divisors * (
            log_probs[depth, rows] != MISSING_PROBABILITY
        )
        rows = hot_rows
        log_divisors = _quantize_log(counts)
        backoffs[depth, rows] = _quantize_log(model.discount * followers) - log_divisors

    results = np.empty(len(ngrams), model.answer_type)
    results["count"], results["shares"] = log_probs[0], log_probs[1:].T
    results["backoffs"] = backoffs[:-1].T
    return results


def _aggregate_scores(batches: Batches, model: LanguageModel) -> Batches:
    """Restore each block's lookup results to token order and compute interpolated text scores."""
    for _, group in iter_groups(batches, "block"):
        payloads = pa.concat_arrays([batch["payload"] for batch in group])
        header = pa.ipc.read_record_batch(payloads[0].as_py(), BLOCK_HEADER_SCHEMA)
        shard_ids, offsets = from_binary_array(header["route"], model.layout.shard_type)
        inverse_order = np.empty(len(shard_ids), np.int64)
        inverse_order[np.argsort(shard_ids, kind="stable")] = np.arange(len(shard_ids))
        results = np.concatenate(
            deserialize_records(payloads[1:], model.answer_type)
        ).take(inverse_order)

        starts, lengths = offsets[:-1], np.diff(offsets)
        unigram_probs = (results["count"] + 0.5) / (
            model.train_tokens + 0.5 * (model.vocabulary_size + 1)
        )
        # Each position predicts the next token. A text's end token uses its start token's count.
        probs = np.roll(unigram_probs, -1)
        probs[offsets[1:] - 1] = unigram_probs[starts]
        positions = np.arange(len(shard_ids)) - starts.repeat(lengths)
        for lag in range(model.order - 1):
            log_prob, backoff = (
                np.roll(results[f][:, lag], lag) for f in ("shares", "backoffs")
            )
            interpolated = (
                _DEQUANTIZATION_TABLE[log_prob] + _DEQUANTIZATION_TABLE[backoff] * probs
            )
            probs = np.where(positions >= lag, np.minimum(interpolated, 1), probs)
        yield pa.record_batch(
            {
                "doc_id": header["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    results["count"] > 0, starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
                "score": np.add.reduceat(np.log10(probs), starts),
            }
        )
