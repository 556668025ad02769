"""Helpers for building small test inputs and comparing results."""

import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs.catalog import Job, get_reference_sql
from growthlens.sources.tables import SCHEMAS

day = date.fromisoformat
at = datetime.fromisoformat

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def _coerce_value(value, dtype: str):
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
        return day(value) if dtype == "date" else at(value)
    return value


def arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows.

    Dates and timestamps may be given as ISO strings, and decimals as plain numbers.
    """
    columns = {}
    for index, (name, dtype) in enumerate(
        field.split() for field in schema.split(", ")
    ):
        columns[name] = pa.array(
            [_coerce_value(row[index], dtype) for row in rows], _ARROW_TYPES[dtype]
        )
    return pa.table(columns)


class DataFrameFactory:
    """Builds DataFrames from the same schema and row format as ``arrow_table``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __call__(self, schema: str, rows: Sequence[Sequence]) -> DataFrame:
        return self.spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _row_sort_key(row: tuple) -> list:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in rounded]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float | Decimal) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order, with float tolerance."""
    actual_rows = sorted(collect_rows(result), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written by its plan."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        elif name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += [children.apply(index) for index in range(children.size())]
    return total


def query_tables(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL against the raw tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_glob = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_glob)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql_definition(
    job: Job, result: DataFrame, data_dir: str | Path
) -> None:
    """Assert that a job's result has the same columns, types and rows as its reference SQL."""
    actual = result.toArrow()
    expected = query_tables(data_dir, get_reference_sql(job))
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_rows(actual, collect_rows(expected))


def precompute_in_threads(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[Callable]:
    """Run ``func`` in a thread pool for every selected test that uses the calling module fixture.

    On small tables Spark spends most of its time on planning and code generation, which use one
    core per query. The parameter names of ``func`` must be a subset of the tests' parametrized
    arguments. Yields a function that takes the same arguments and blocks until the result is ready.
    """
    param_names = list(inspect.signature(func).parameters)
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in param_names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {case: pool.submit(func, *case) for case in cases}
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)
