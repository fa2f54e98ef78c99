"""Helpers for building small test tables and comparing results."""

import math
import os
import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.plans.catalog import get_sql
from forecourt.sources.inputs import SCHEMAS

START = datetime(2026, 5, 4)

# Runs a test with the regular plans and again with the skew-handling plans that split hot keys. See the `sessions` fixture.
parametrize_sizes = pytest.mark.parametrize("size", ["as_small", "as_large"])


class SimulatedCrash(RuntimeError):
    """A failure injected by a test."""


def simulate_crash(*args, **kwargs):
    raise SimulatedCrash("stopped by the test")


def sample_tables(scale: str) -> str:
    """Return the directory of realistic sample tables for `scale`. Skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_link(name: object) -> str:
    return f"https://cars.example/{name}"


def make_timestamp(**offset: float) -> datetime:
    return START + timedelta(**offset)


def format_price(millions: int) -> str:
    return f"{millions * 1_000_000:,} đ".replace(",", ".")


def make_car(name: object, **overrides) -> dict:
    """Build a row of the cleaned (silver) cars table."""
    return {
        "link": make_link(name),
        "title": f"car {name}",
        "price": 400_000_000,
        "km_driven": 50_000,
        "brand": "Torvana",
        "model": "Ryneon",
        "year": 2020,
        "location": "Vân Trầm",
        "transmission": "Tự động",
        "fuel_type": "Xăng",
        **overrides,
    }


def make_raw_listing(row_id: int, name: object = "a", **overrides) -> dict:
    """Build a raw listing from valid defaults, with `overrides` applied."""
    return {
        "row_id": row_id,
        "batch_date": date(2026, 5, 4),
        "crawled_at": make_timestamp(minutes=row_id),
        "link": make_link(name),
        "title": f"car {name}",
        "price_raw": format_price(400),
        "address": "Quận 1, Vân Trầm",
        "mileage": "50000",
        "brand": "Torvana",
        "model": "Ryneon",
        "model_year": "2020",
        "gearbox": "Tự động",
        "fuel": "Xăng",
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from `rows` using an input table's schema. Missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as a sorted list of tuples, selecting only `columns` if given."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*columns) if columns else df)
        ),
        key=_sort_key,
    )


def run_reference_sql(name: str, data_dir: Path | str) -> list[dict]:
    """Run the reference query `name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = conn.sql(get_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles may differ by a relative `tolerance`."""
    actual, expected = (
        collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    columns = list(actual[0])
    assert set(columns) == set(expected[0]), f"{columns} instead of {list(expected[0])}"
    sorted_inputs = (
        sorted((tuple(row[c] for c in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_inputs):
        for column, a, b in zip(columns, actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
            )
            assert (
                is_close or a == b
            ), f"{column}: {actual_row} instead of {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute `df` and return the row count of each shuffle stage."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]
