"""Tests for the corpus pipeline and its individual stages."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PASSAGE,
    make_document_table,
    documents,
    token_ids,
    write_corpus,
)
from tests.support import assert_same_rows, inject_failures

# Synthetic benchmark question.
QUESTION_TEMPLATE = "If {} walks {} miles to the old mill and back again, how far is the whole long way?"


def read_stage_tables(spark, out_dir):
    return [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    essay = " ".join(f"the {i} words of an essay" for i in range(800))
    rows = [(1, PASSAGE), (2, "123 ..."), (3, "αυτό το κείμενο", None), (4, PASSAGE)]
    rows += [(5, f"{PASSAGE}\nIts own ending."), (6, essay), (7, f"{essay} again")]
    rows += [(8, "Homework: " + QUESTION_TEMPLATE.format("Bea", 7))]
    data_dir = write_corpus(tmp_path, rows, [QUESTION_TEMPLATE.format("Ann", 3)])
    chunks = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    tables = read_stage_tables(spark, tmp_path / "out")
    doc_ids_by_stage = [
        sorted(row.doc_id for row in table.collect()) for table in tables
    ]
    assert doc_ids_by_stage == [
        [1, 4, 5, 6, 7, 8],
        [1, 5, 6, 7, 8],
        [1, 5, 6, 8],
        [1, 5, 6],
    ]
    final_docs = [(1, PASSAGE), (5, "Its own ending."), (6, essay)]
    expected = [(doc_id, text, len(text)) for doc_id, text in final_docs]
    assert_same_rows(tables[-1].select("doc_id", "text", "n_chars"), expected)
    ids = b"".join(chunk.ids for chunk in chunks.orderBy("doc_id", "start").collect())
    assert np.frombuffer(ids, "<u4").tolist() == [
        i for _, text in final_docs for i in token_ids(text)
    ]


def test_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    *upstream_stages, (last_name, last_stage) = corpus_pipeline.STAGES
    run_once_stages = [
        (name, inject_failures(stage, on_calls={2})) for name, stage in upstream_stages
    ]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*run_once_stages, (last_name, inject_failures(last_stage, {1}))],
    )
    args = [
        write_corpus(tmp_path, [(1, PASSAGE), (2, PASSAGE), (3, "1")]),
        f"{tmp_path}/out",
    ]
    with pytest.raises(OSError, match="outage"):
        corpus_pipeline.main(args)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
    assert "holds an earlier run" in capsys.readouterr().err

    corpus_pipeline.main([*args, "--resume"])
    assert capsys.readouterr().out.split()[1::2] == ["2", "1", "1", "1", "1"]


def test_pipeline_preserves_columns_and_packs_remaining_documents(
    spark, rows, tmp_path
):
    chunks = corpus_pipeline.run(spark, write_corpus(tmp_path, rows), f"{tmp_path}/out")
    tables = read_stage_tables(spark, tmp_path / "out")
    assert all(
        table.columns == make_document_table([]).column_names for table in tables
    )
    expected = [(row.doc_id, len(token_ids(row.text))) for row in tables[-1].collect()]
    assert len(expected) >= len(rows) / 2
    assert_same_rows(
        chunks.filter("start = 0").select("doc_id", "doc_tokens"), expected
    )


@pytest.mark.parametrize(
    ("name", "dropped_ids"),
    [
        ("language_id", [1, 2, 3, 10, None]),
        ("line_dedup", [7]),
        ("simhash_near_dedup", [2, 3, 6, 7, None]),
        ("benchmark_decontamination", [6, 6, 7, None]),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped_ids):
    docs = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "map('kind', 1) AS details"
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, [], [PASSAGE])
    )
    output_ids = [
        row.doc_id for row in result.collect() if name != "packing" or row.start == 0
    ]
    assert Counter([*output_ids, *dropped_ids]) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_TEXTS
    )
