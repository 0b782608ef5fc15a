"""Tests for the compact sequences, trie and language model against a count-based reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labqc.llm import queries
from labqc.llm.elias_fano import EliasFano, PackedInts, join_sections, split_sections
from labqc.llm.language_model import (
    STEPS_PER_DECADE,
    load_language_model,
    score_documents,
    train_language_model,
)
from labqc.llm.ngrams import (
    ROOT_KEY,
    ShardLayout,
    extract_ngrams,
    plan_layout,
    prefix_keys,
)
from tests.llm.support import split_ascii_words, documents
from tests.support import assert_same_rows, read_rows

START, END = 0, 1


def round_trip(codec, values):
    return codec(
        split_sections(join_sections(codec.sections(np.array(values, np.int64))))
    )


def quantised_ratio(numerator, denominator):
    steps = [
        round(math.log10(value) * STEPS_PER_DECADE)
        for value in (numerator, denominator)
    ]
    return 10 ** ((steps[0] - steps[1]) / STEPS_PER_DECADE)


def reference_scores(train_rows, rows, order=3, discount=1.0):
    def iter_ngrams(text):
        tokens = (START, *split_ascii_words(text), END)
        for i in range(1, len(tokens)):
            yield [
                tokens[i - length : i] for length in range(min(order, i + 1))
            ], tokens[i]

    counts = Counter(
        (context, token)
        for _, text in train_rows
        for contexts, token in iter_ngrams(text)
        for context in contexts
    )
    totals = Counter()
    successor_counts = Counter(context for context, _ in counts)
    for (context, _), count in counts.items():
        totals[context] += count

    for doc_id, text in rows:
        in_vocab, unigram_score, score = [], 0.0, 0.0
        for contexts, token in iter_ngrams(text):
            in_vocab.append(counts[(), token] > 0)
            prob = (counts[(), token] + 0.5) / (
                totals[()] + 0.5 * (successor_counts[()] + 1)
            )
            unigram_score += math.log10(prob)
            for context in filter(totals.get, contexts[1:]):
                prob *= quantised_ratio(
                    discount * successor_counts[context], totals[context]
                )
                if counts[context, token] > discount:
                    prob += quantised_ratio(
                        counts[context, token] - discount, totals[context]
                    )
                prob = min(prob, 1)
            score += math.log10(prob)
        yield doc_id, len(in_vocab), sum(in_vocab), unigram_score, score


@settings(deadline=None)
@given(st.lists(st.integers(-(2**54), 2**54)))
def test_packed_ints_round_trip(values):
    assert round_trip(PackedInts, values)[np.arange(len(values))].tolist() == values


@settings(max_examples=300, deadline=None)
@given(st.data(), st.sampled_from([3, 300, 2**40]))
def test_elias_fano_find_matches_linear_scan(data, max_value):
    values = sorted(data.draw(st.lists(st.integers(0, max_value), max_size=200)))
    sequence = round_trip(EliasFano, values)
    assert sequence[np.arange(len(values))].tolist() == values
    begin, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    targets = [*values, *(value + 1 for value in values), 0, 2**50]
    actual = sequence.find(np.array(targets), np.array(begin), np.array(end))
    in_range = values[begin:end]
    assert actual.tolist() == [
        begin + in_range.index(t) if t in in_range else -1 for t in targets
    ]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    assert 8 * len(join_sections(EliasFano.sections(values))) / len(values) < 12.1


def test_scores_match_reference(rows, docs, spark, tmp_path):
    train_rows = rows[::2] + rows[1::4]
    model = train_language_model(
        documents(spark, train_rows), str(tmp_path), shard_bytes=20_000
    )
    assert_same_rows(score_documents(docs, model), reference_scores(train_rows, rows))


@pytest.mark.parametrize(("order", "discount"), [(1, 1.0), (2, 0.75), (4, 0.5)])
def test_scores_match_reference_for_custom_order_and_discount(
    spark, tmp_path, order, discount
):
    words = np.random.default_rng(order).choice(list("aaaaaabbcde"), (60, 9))
    rows = [(i, " ".join(row[: i % 10])) for i, row in enumerate(words)]
    train_language_model(
        documents(spark, rows[:40]), str(tmp_path), order, discount, shard_bytes=9
    )
    scores = score_documents(
        documents(spark, rows), load_language_model(spark, str(tmp_path)), 1
    )
    assert_same_rows(scores, reference_scores(rows[:40], rows, order, discount))


def test_text_probabilities_sum_to_one(spark, tmp_path):
    train_rows = list(enumerate(["a", "a", "a a", "a a a", "", "", ""] * 500))
    model = train_language_model(documents(spark, train_rows), str(tmp_path))
    all_texts_df = documents(spark, [(n, "a " * n) for n in range(40)])
    total = sum(
        10**row.score for row in score_documents(all_texts_df, model, 1).collect()
    )
    assert total == pytest.approx(1, abs=0.03)


def test_empty_model_returns_zero_scores(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    scores = score_documents(documents(spark, [(1, "a b")]), model, passes=1)
    assert_same_rows(scores, [(1, 3, 0, 0.0, 0.0)])


def test_planned_layout_avoids_shard_skew_from_frequent_bigrams(spark):
    texts = [
        " ".join(f"of the w{i}x{j}" for j in range(50)) + " la" * 100
        for i in range(200)
    ]
    keys = prefix_keys(extract_ngrams(pa.array(texts), 3)[0])
    layout = plan_layout(documents(spark, list(enumerate(texts))).select("text"), 3, 20)
    assert (
        np.bincount(ShardLayout(20, pd.Index([ROOT_KEY])).route(keys)).max()
        > len(keys[0]) / 3
    )
    assert np.bincount(layout.route(keys)).max() < 1.5 * len(keys[0]) / 20


def test_query_trains_on_four_folds_and_beats_unigram_baseline_on_holdout(
    spark, medium_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    reference = list(
        reference_scores([row for row in rows if not held_out[row[0]]], rows)
    )
    total = sum(row[1] for row in reference if not held_out[row[0]])
    expected = [
        (i, held_out[i], n, known, total, *scores) for i, n, known, *scores in reference
    ]
    assert_same_rows(queries.language_model_scores(spark, medium_dir), expected)
    assert (
        sum(score - baseline for i, *_, baseline, score in reference if held_out[i]) > 0
    )
