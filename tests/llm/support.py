"""Edge-case documents and reference implementations for the corpus operator tests."""

import os
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = """
    key row start removed spans fingerprint prediction score lane block bit window tokens ids a.b
    _salt src_row
""".split()

PASSAGE = "First line of the passage.\nSecond line of it.\nAnd the third line."
LONG_TEXT = "\n".join(
    f"Line {i} of the long text has word{i % 97} in it." for i in range(6000)
)
# Synthetic test data.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n\x0b\x0c "),
    (4, "word"),
    (5, "Two WORDS"),
    (6, PASSAGE),
    (6, PASSAGE),
    (7, PASSAGE),
    (7, "Another text under the same id."),
    (None, PASSAGE + "\nWith one more line."),
    (None, None),
    (-(2**63), "  spaces   before,  within  and after \n \n"),
    (
        2**63 - 1,
        "ÉCOLE école 日本語 のテキスト 🙂 á \x00 it's <|endoftext|>  <|endoftext|> x",
    ),
    (8, LONG_TEXT),
    (9, "x" * 50_000),
    (10, "12 34 ... !!"),
    (11, "la " * 3000),
]


def make_document_table(rows, lang="en") -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang])`` rows, adding clashing column names."""
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array([(*row, lang)[2] for row in rows], pa.string()),
            "n_chars": pa.array(
                [row[1] and len(row[1]) or 0 for row in rows], pa.int64()
            ),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CLASHING_COLUMN_NAMES
            },
        }
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Return :func:`make_document_table` output as a DataFrame with at most three partitions."""
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def write_corpus(folder: Path, rows, benchmark_texts=()) -> str:
    """Write the documents and benchmark texts to ``folder`` as Parquet and return its path."""
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None) -> list[int]:
    """Encode the full text in a single tokenizer call and append the end-of-text token ID."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def split_ascii_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
