"""Small test corpora. All texts are synthetic, including the low-quality and malformed ones."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tripmetrics.llm.queries import get_reference_sql

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string"},
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key kept n_rows text_hash digest content salt start stop count n_removed piece length offset sequence_id "
    "size kind rank score point group origin n_words labels node home block symbols token seed best page rule"
).split()

_SYLLABLES = "an er th in on re ble tion ü é sch ou".split()
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate text from synthetic words, with random punctuation and line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 3, 1])[0] for word in words
    ).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = split_words(text)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_documents(texts: list[str | None], first_id: int = 0, **columns) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        | columns
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank, short, long, repetitive and duplicate texts, with unusual whitespace and characters."""
    passage = generate_text(1, 60)
    return [
        *[
            None,
            "",
            " \t\n\r\x0b\x0c ",
            "word",
            "Word",
            "two words",
            " two\n\nwords ",
            "É",
            "é",
            None,
        ],
        "non\xa0breaking\u2003spaces\x85are no\x1fgaps \xa0 here  \n\n 's it's 12ab3 \x00 ▁mark",
        "漢字 😀😀 <|endoftext|> a  <|endoftext|>b ≠ İ ǅ",
        "again " * 70,
        "same line here\n\n \nsame line here\n \nother ### line <b>\nsame line here\r\n",
        passage,
        passage,
        passage.upper(),
        f"{generate_text(2, 30)}\n{passage.replace(' ', '  ')}\n{generate_text(3, 30)}",
        " ".join(split_words(passage)[:19]),
        " ".join(split_words(passage)[5:25]),
        replace_random_words(passage, 4, 1),
        "x" * 3000,
        generate_text(5, 30_000),
    ]


def make_invalid_key_rows() -> list[dict]:
    """Return rows with null ids, duplicate rows, and different texts that share an id."""
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in (11, 12, 13))
    rows = [
        (None, text_a),
        (None, text_b),
        (None, None),
        (7, text_a),
        (7, text_a),
        (7, text_c),
        (8, text_c),
        (9, ""),
    ]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in rows]


def table(rows: list[dict], name: str = "documents") -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def create_test_df(spark, rows: list[dict], name: str = "documents") -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return spark.createDataFrame(table(rows, name)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` and return its path. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(tables.get(name, []), name), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    connection = duckdb.connect()
    for view in SCHEMAS:
        connection.execute(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
    expected = connection.execute(get_reference_sql(name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall())
