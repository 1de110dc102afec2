"""Corpus table helpers for the tests. All texts and labels are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_arrow_table, create_dataframe

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords ",
    "12 345 !?",
    "no\N{NO-BREAK SPACE}break\x1cor\x85split\N{IDEOGRAPHIC SPACE}here",
    "É é e\N{COMBINING ACUTE ACCENT} ΣΟΦΟΣ İ ß \N{LATIN SMALL LIGATURE FI}",
    "映像を見る \N{BICYCLE}\N{ZERO WIDTH JOINER}\U0001fae8 \x00 \N{LOWER ONE EIGHTH BLOCK}x",
    "<|endoftext|> <|ENDOFTEXT|>a<s>b</s> <unk> <0x41> it's",
    "x" * 5000,
]

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "block bucket component count digest epoch fraction hash id key label node offset payload"
    " place position prediction row row_key rows seed serial sha1 size sketch stratum weight"
).split()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words from the given alphabet."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``documents`` DataFrame; ``lang`` and ``source`` default to null if omitted."""
    return create_dataframe(
        spark, TABLE_SCHEMAS["documents"], [(*row, None, None)[:4] for row in rows]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each internal name, plus a map column that cannot be hashed or compared."""
    extra_columns = {
        name: lit("clash") for name in INTERNAL_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def write_corpus(folder: Path, **tables: list) -> str:
    """Write the corpus tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
