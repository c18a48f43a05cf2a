"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row size class kept rule spans n_words digest shard key group host path epoch _0 a.b".split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate ``n_words`` random lowercase words from a vocabulary of ``vocab_size`` words."""
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrt")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1, 20)
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, very short, repetitive, non-ASCII and very long texts."""
    rng = random.Random(1)
    return [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "one two\nthree",
        "Ünï çödé 日本語 😀 no break here \x00 \x1f end",
        "same line\nsame line\n \n \nsame line \nsame line\r\n#|<>&",
        "again " * 400,
        "x" * 300_000,
        generate_text(rng, 60_000, 10**6),
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples. Missing trailing values are null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
