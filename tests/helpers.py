"""Helpers for building small test datasets and comparing results."""

import io
import json
import math
import os
import time
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripmetrics.sources.datasets import SCHEMAS
from tripmetrics.sources.files import Location
from tripmetrics.sources.logs import LOG_NAMES
from tripmetrics.specs import load_all_specs, with_shared_views

T0 = datetime(2025, 3, 31)

_MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "topic": "string",
    "arrived_at": "timestamp_ntz",
    "payload": "string",
}
DATASET_SCHEMAS = SCHEMAS | dict.fromkeys(LOG_NAMES.values(), _MESSAGE_SCHEMA)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_shared_data_dir(name: str) -> str:
    """Return the path of a shared test data directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def minutes(count: float) -> datetime:
    """Return the timestamp ``count`` minutes after ``T0``."""
    return T0 + timedelta(minutes=count)


def make_message(message_id: int, topic: str, arrived_at: datetime, payload) -> dict:
    """Build a message log row, serializing a dict payload as JSON."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "message_id": message_id,
        "topic": topic,
        "arrived_at": arrived_at,
        "payload": text,
    }


def add_file(folder, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a dataset, with a later mtime than existing files. Missing columns are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in DATASET_SCHEMAS[name].items()
        ]
    )
    dataset_dir = Path(folder) / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    time.sleep(0.01)
    pq.write_table(pa.Table.from_pylist(rows, schema), dataset_dir / "_incoming")
    (dataset_dir / "_incoming").rename(dataset_dir / f"{uuid.uuid4().hex}.parquet")


def write_datasets(folder, **datasets: list[dict]) -> str:
    """Write every dataset to ``folder`` and return its path. Datasets that are not provided are written empty."""
    for name in DATASET_SCHEMAS:
        add_file(folder, name, datasets.get(name, []))
    return str(folder)


def read_dataset(folder: str, name: str) -> list[dict]:
    """Read a dataset's rows with PyArrow, without Spark."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in ``folder``."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_query(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the datasets in ``folder`` and the library's shared views, and return its rows."""
    return connect_duckdb(folder).execute(with_shared_views(sql)).fetchall()


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def wait_until(condition, seconds: float = 180) -> None:
    """Poll until a running stream satisfies ``condition``, timing out after ``seconds``."""
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "the stream didn't get there in time"
        time.sleep(0.3)


@contextmanager
def crash_writing(folder: str, just_after: bool = False):
    """Simulate a crash just before or just after a rename into ``folder``. Other writes succeed."""
    original_rename = Location.rename

    def rename_or_crash(source, target):
        if f"/{folder}/" not in target.path:
            return original_rename(source, target)
        if just_after:
            original_rename(source, target)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Location, "rename", rename_or_crash)
        yield


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, within float tolerance and treating NaN as equal to NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(result_df, name: str, folder: str) -> None:
    """Assert that a job's rows, column names and column types match its SQL spec."""
    expected = connect_duckdb(folder).execute(load_all_specs()[name])
    expected_dtypes = [
        (column, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for column, dtype, *_ in expected.description
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected.fetchall())
