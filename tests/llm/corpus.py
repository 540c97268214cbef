"""Synthetic text and table helpers for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni ma mi ra ri sa shi".split(),
    "or": "or ol om bor gol dom vor lod ob og eb el de ve".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !?",
    "Éa ÉA\u00a0éa\u2003İß\x00\x1c",
    "日本語のテキスト、句読点。",
    "👩\u200d👩\u200d👧 e\u0301 \U0010ffff",
    "it's   they'll\n\n\n  <s> <|endoftext|> ▁▁",
    "a" * 3000,
    " " * 700 + "b",
    "ab " * 20_000,
]

_TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate deterministic text in one of two synthetic languages."""
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def column_values(df: DataFrame, column: str) -> list:
    """Return a column's values, ordered by ``doc_id``."""
    arrow_table = df.select("doc_id", df[column].alias("value")).toArrow()
    return arrow_table.sort_by("doc_id")["value"].to_pylist()


def write_corpus(folder: Path, **rows_by_table) -> str:
    """Write all four corpus tables as Parquet. Tables with no rows given are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
