"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "key row count size kept digest stratum shard target copies n_tokens score host lines _text"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two WORDS",
    "nul\x00 and\x1c controls\x85 no\xa0break  wide　space",
    "Ünïcödé İstanbul ǅ 漢字かな 🙂🙂 é",
    "it's  they're   we'LL 1234567 ...\n\n\n  indented\r\n",
    "<|endoftext|> in a <|endoftext|><|endoftext|> text",
]


def generate_prose(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate seeded random words with sentence and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, plus clashing columns."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a dummy string column for each name in ``CLASHING_NAMES``."""
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 220_000)]))
    return [
        *rows,
        *[(50, "a repeated row")] * 2,
        (50, "same id"),
        (None, "no id"),
        (None, None),
    ]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns and rows match a DuckDB query over the documents table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())
