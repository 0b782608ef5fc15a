"""Tests for language identification: held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from labqc.llm import queries
from labqc.llm.language_id import (
    NUM_HASHES,
    FILTER_BITS,
    LanguageFilters,
    identify_languages,
    filter_by_language,
    load_language_filters,
    save_language_filters,
    train_language_filters,
)
from tests.llm.support import documents
from tests.support import assert_same_rows, read_rows

LABELLED_DOCUMENTS = [
    (1, "the cat sat on the mat with the other cats", "en"),
    (2, "that was then and this is now", "en"),
    (3, "кошка сидела на ковре с другими кошками", "ru"),
    (4, "αυτό το κείμενο δεν έχει ετικέτα", None),
    (5, None, "fr"),
]


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(documents(spark, LABELLED_DOCUMENTS))


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    result = queries.document_languages(spark, medium_dir).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(i, zlib.crc32(str(i).encode()) % 5 == 0) for i in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )


def test_score_is_fraction_of_known_ngrams(filters):
    assert list(filters.languages) == ["en", "ru"]
    predictions, scores = filters.predict(["THE, cat!", "", "кошка", "ζ", "12 ..."])
    # Of the six n-grams of " ζ ", only the two spaces match. The sparser Bloom filter wins
    # because it has the lower false positive rate.
    assert predictions.tolist() == ["en", "und", "ru", "ru", "und"]
    assert scores.tolist() == pytest.approx([1, 0, 1, 1 / 3, 0])


def test_only_texts_without_letters_are_undetermined(rows, docs):
    result = identify_languages(docs, train_language_filters(docs)).collect()
    expected = [
        (i, "en" if any(map(str.isalpha, text or "")) else "und") for i, text in rows
    ]
    assert_same_rows([row[:2] for row in result], expected)
    assert all(row.score == (row.lang_pred == "en") for row in result)


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some text", None)])
    assert_same_rows(
        identify_languages(docs, train_language_filters(docs)), [(1, "und", 0.0)]
    )


def test_prediction_corrects_for_saturated_filter_false_positives(filters):
    noise = (np.random.default_rng(0).random(FILTER_BITS) < 0.9).astype(np.uint8) << 1
    text = " ".join(
        ["the cat sat"] * 20 + [f"{chr(0x4E00 + i) * 2}" for i in range(200)]
    )
    for fp_rate, expected_lang in [(0, "ru"), (0.9**NUM_HASHES, "en")]:
        saturated = LanguageFilters(
            filters.languages, filters.slices | noise, np.array([0, fp_rate])
        )
        assert saturated.predict([text])[0].tolist() == [expected_lang]


def test_supports_more_than_eight_languages_across_slices(spark):
    rows = [(i, letter * 9, f"lang-{letter}") for i, letter in enumerate("abcdefghijk")]
    docs = documents(spark, rows)
    result = identify_languages(docs, train_language_filters(docs)).drop("score")
    assert_same_rows(result, [(i, lang) for i, _, lang in rows])


def test_training_sample_is_capped_and_deduplicated(spark):
    texts = [letter * 9 for letter in "abcdefghijklmnopqrstuvwxyz"]
    docs = documents(spark, list(enumerate(texts * 20)))
    _, scores = train_language_filters(docs, sample_per_language=10).predict(texts)
    assert np.count_nonzero(scores > 0.99) == 10


def test_filter_by_language_drops_unknown_and_unselected_languages(spark, filters):
    docs = documents(spark, LABELLED_DOCUMENTS)
    assert_same_rows(
        filter_by_language(docs, filters), docs.filter("doc_id <= 3").collect()
    )
    assert_same_rows(
        filter_by_language(docs, filters, languages=["ru"]).select("doc_id"), [(3,)]
    )


def test_saved_filters_round_trip_and_overwrite_existing_file(spark, filters, tmp_path):
    docs = documents(spark, LABELLED_DOCUMENTS)
    path = str(tmp_path / "languages.arrow")
    for trained in (train_language_filters(documents(spark, [])), filters):
        save_language_filters(spark, trained, path)
        result = identify_languages(
            docs.drop("lang"), load_language_filters(spark, path)
        )
        assert_same_rows(result, identify_languages(docs, trained).collect())
