"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é \u00a0 İ 𝒳𝒴 \u2028 東京\x00",
    "a\n\n\na\n",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus a few that commonly cause name collisions or quoting errors."""
    return df.withColumns(
        dict.fromkeys([*names, "key", "_0", "count", "a.b"], F.lit("extra"))
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def read_stored_rows(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def write_corpus(corpus_dir: Path, tables: Mapping[str, DataFrame]) -> str:
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
