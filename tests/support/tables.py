"""Helpers for writing small test tables, reading them without Spark, and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from advertmart.schema import POSTING_FIELDS
from advertmart.sources.tables import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns omitted from a dict are null."""
    columns = dict(column.split() for column in re.split(r",\s", schema))
    dicts = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]
    return pa.Table.from_pylist(
        dicts, pa.schema({n: _ARROW_TYPES[t] for n, t in columns.items()})
    )


def frame(spark, schema: str, rows):
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def posting_rows(*rows):
    """Build posting rows in ingestion order from dicts or tuples of the posting fields."""
    dicts = (
        row if isinstance(row, dict) else dict(zip(POSTING_FIELDS, row)) for row in rows
    )
    return [
        {"ingest_seq": n, "load_date": date(2024, 1, 1), **row}
        for n, row in enumerate(dicts)
    ]


def postings(spark, *rows):
    return frame(spark, "job_postings", posting_rows(*rows))


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, texts: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_rows(actual_df, expected) -> None:
    """Assert the DataFrame has exactly the expected rows, ignoring order and extra dict keys."""

    def to_multiset(rows):
        return Counter(
            tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    columns = actual_df.columns
    expected_counts = to_multiset(
        [row[n] for n in columns] if isinstance(row, dict) else row for row in expected
    )
    actual_counts = to_multiset(actual_df.collect())
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{columns}\nsurplus {extra[:3]}\nlacking {missing[:3]}"


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
