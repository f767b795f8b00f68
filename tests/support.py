"""Helpers shared by the tests."""

import gzip
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.plans.statements import load_statements
from pagetide.sources.files import Folder
from pagetide.sources.tables import SCHEMAS

START = datetime(2024, 3, 1)
STATEMENTS = load_statements()


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale_factor}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def hour(hour_offset: float) -> datetime:
    """Return the timestamp `hour_offset` hours after `START`."""
    return START + timedelta(hours=hour_offset)


def count_file_path(hour_offset: int, prefix: str = "") -> str:
    """Return the pagecount file path for the given hour offset from `START`."""
    return f"{prefix}pagecounts-{hour(hour_offset):%Y%m%d-%H}0000.gz"


def arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def write_tables(tables_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def make_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given records."""
    return spark.createDataFrame(arrow_table(records, schema), schema).repartition(3)


def evaluate_column_function(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each string and return the results keyed by input."""
    input_df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(rows(input_df.withColumn("result", column_fn(F.col("text")))))


def rows(source: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, optionally selecting `columns`."""
    if isinstance(source, DataFrame):
        table = source.select(*columns or "*").toArrow()
    else:
        table = source.select(list(columns) or source.column_names)

    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value in row
            if not isinstance(value, (float, list))
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(statement).to_arrow_table()


def get_expected_rows(query_name: str, tables_dir: str, *columns: str) -> list[tuple]:
    """Run a query's reference SQL and return the sorted rows."""
    return rows(run_sql(STATEMENTS[query_name], tables_dir), *columns)


def assert_matches_sql(result_df: DataFrame, statement: str, tables_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(statement, tables_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(rows(actual), rows(expected))


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def count_lines(spark: SparkSession, lines_by_path: dict[str, list[str]]) -> DataFrame:
    """Create a DataFrame of raw archive lines from a mapping of file path to lines."""
    records = [(path, line) for path, lines in lines_by_path.items() for line in lines]
    return make_df(spark, records, "file_path string, line string")


def write_files(
    output_dir: Path, lines_by_path: dict[str, list[str]], modified: float | None = None
) -> None:
    """Write text files under `output_dir`, compressing those with a `.gz` extension."""
    for relative_path, lines in lines_by_path.items():
        path = output_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        path.write_bytes(
            gzip.compress(content) if relative_path.endswith(".gz") else content
        )
        if modified is not None:
            os.utime(path, (modified, modified))


def make_access_log_record(
    request_id: int,
    requested: float | None,
    title: str = "Harbor",
    client: str | None = "reader",
    received: float | None = None,
    status: int | None = 200,
    size: int | None = 100,
) -> tuple:
    """Build a synthetic page request. `requested` and `received` are seconds after `START`."""
    requested_at = None if requested is None else START + timedelta(seconds=requested)
    received_at = START + timedelta(seconds=requested if received is None else received)
    url = f"http://qal.encyclo.example/page/{title}"
    return request_id, requested_at, received_at, client, "GET", status, size, url


@contextmanager
def _fail_at_commit(last_act: Callable) -> Iterator[None]:
    def inject_failure(*args) -> None:
        last_act(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def stopped_before_commit():
    """Return a context manager that fails a job after it writes its data but before it commits."""
    return _fail_at_commit(lambda *_: None)


def stopped_after_commit():
    """Return a context manager that fails a stream between its commit and Spark's checkpoint."""
    return _fail_at_commit(Folder.create_text)
