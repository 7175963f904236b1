"""Helpers for building small test corpora. All texts are synthetic."""

import zlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from cupel.llm.queries import TABLES
from tests.rows import make_dataframe

_SYLLABLES = "ba ke li mo nu pra sté tor vin zö gal hum".split()

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key digest id node block copy run count label task share number words _salt _word a.b`c"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = DataType.fromDDL(schema)
    return make_dataframe(
        spark, struct_type, *(dict(zip(struct_type.names, row)) for row in rows)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return frame(spark, "doc_id bigint, text string, source string", rows)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def conflicting_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


EDGE_CASE_ROWS = [
    (901, None, "odd"),
    (902, "", None),
    (903, " \t\r\n", "odd"),
    (904, "word", None),
    (905, "😡 İß\u00a0é\x00 漢字。", ""),
    (906, generate_text(906, 30_000), "odd"),
    (907, "x" * 100_000, "odd"),
    (908, generate_text(908, 40), "odd"),
    (908, generate_text(908, 40), "odd"),
    (908, generate_text(909, 40), "odd"),
    (None, generate_text(910, 40), None),
    (None, None, None),
]


def run_corpus_sql(query: str, source: str | dict[str, DataFrame]) -> list[dict]:
    """Run a DuckDB query against a corpus directory or a mapping of table names to DataFrames."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda t: zlib.crc32(t.encode()), ["VARCHAR"], "BIGINT"
        )
        if isinstance(source, str):
            for name in TABLES:
                conn.read_parquet(str(Path(source, f"{name}.parquet"))).create_view(
                    name
                )
        else:
            for name, df in source.items():
                conn.register(name, df.toArrow())
        return pa.table(conn.sql(query)).to_pylist()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
