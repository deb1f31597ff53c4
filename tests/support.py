"""Test helpers for writing small tables, querying DuckDB and comparing rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lotwatch.definitions import get_sql_definition, with_shared_ctes
from lotwatch.sinks.versions import VersionedOutput
from lotwatch.sources.schemas import SCHEMAS, get_column_types

at = datetime.fromisoformat

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    arrays = {
        column: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
        for index, (column, dtype) in enumerate(get_column_types(name).items())
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def append_source_file(source: str | Path, name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a source table as a new Parquet file."""
    folder = Path(source) / f"{name}.parquet"
    write_table(folder / f"{len(list(folder.glob('*'))):03d}.parquet", name, rows)


def write_source(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name in SCHEMAS:
        append_source_file(folder, name, tables.get(name, []))
    return str(folder)


def execute_duckdb(source: str, statement: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.execute(statement)


def run_query(source: str, statement: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return execute_duckdb(source, with_shared_ctes(statement)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def nulls_first(row: Iterable) -> tuple:
    return tuple(
        (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=nulls_first,
    )
    expected_rows = sorted(expected, key=nulls_first)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql_definition(result: DataFrame, job, source: str) -> None:
    expected = execute_duckdb(source, get_sql_definition(job))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())


def fail_before_publishing(
    monkeypatch, suffix: str, version: int | None = None
) -> None:
    """Make the output whose path ends in ``suffix`` fail once its files are written."""
    original_publish = VersionedOutput.publish

    def failing_publish(self, *args, **kwargs):
        if self.path.endswith(suffix) and version in (None, self.version + 1):
            raise SimulatedFailure(self.path)
        original_publish(self, *args, **kwargs)

    monkeypatch.setattr(VersionedOutput, "publish", failing_publish)


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
