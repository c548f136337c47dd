"""Helpers to build small input tables and to compare results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from inspect import signature
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from monthwise.jobs import JOBS
from monthwise.plain_sql import load_sql
from monthwise.sources.tables import SCHEMAS, table_path
from monthwise.storage.folder import Folder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
TERM_TYPE = pa.struct(
    {"feature_name": pa.string()}
    | dict.fromkeys(["weight", "center", "spread"], pa.float64())
)


class MarketExamples(NamedTuple):
    """One market's examples in chronological order. The first ``n_train`` form the training set."""

    names: list[str]
    x: np.ndarray
    y: np.ndarray
    n_train: int

    @property
    def train(self) -> tuple[np.ndarray, np.ndarray]:
        return self.x[: self.n_train], self.y[: self.n_train]


class ConcurrentJobRunner:
    """Runs jobs concurrently, because a single job leaves most cores idle. Each gets its own output directory."""

    def __init__(self, spark, make_output_dir):
        self._spark = spark
        self._new_folder = make_output_dir
        self._pool, self._runs = ThreadPoolExecutor(4), {}

    def start(self, data_dir: str, *job_names: str) -> None:
        for job_name in job_names:
            if (job_name, data_dir) not in self._runs:
                folder = Folder(self._spark, str(self._new_folder(job_name)))
                self._runs[job_name, data_dir] = (
                    self._pool.submit(self._run, job_name, data_dir, folder),
                    folder,
                )

    def result(self, job_name: str, data_dir: str) -> pa.Table:
        self.start(data_dir, job_name)
        return self._runs[job_name, data_dir][0].result()

    def output(self, job_name: str, data_dir: str) -> Folder:
        self.result(job_name, data_dir)
        return self._runs[job_name, data_dir][1]

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, job_name: str, data_dir: str, folder: Folder) -> pa.Table:
        options = (
            {"output_dir": folder.path}
            if "output_dir" in signature(JOBS[job_name]).parameters
            else {}
        )
        return JOBS[job_name](self._spark, data_dir, **options).toArrow()


def month(offset: int, day: int = 1) -> date:
    """Return the given day of the month ``offset`` months after January 2010."""
    return date(2010 + offset // 12, offset % 12 + 1, day)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    scalar_ddl, has_terms, _ = SCHEMAS[table_name].partition(", terms ")
    fields = {
        name: ARROW_TYPES[dtype]
        for name, dtype in map(str.split, scalar_ddl.split(", "))
    }
    schema = pa.schema(fields | ({"terms": pa.list_(TERM_TYPE)} if has_terms else {}))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_rows(Path(table_path(str(data_dir), name)), name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's plain SQL queries in DuckDB and return the result."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    return pa.table(connection.sql(load_sql(query_name)))


def build_market_examples_with_sql(
    data_dir: str, query_name: str, target_col: str
) -> dict[int, MarketExamples]:
    """Build the examples for every market with enough rows to train on, without using Spark."""
    features_pdf = run_sql(data_dir, query_name).to_pandas().sort_values("month_start")
    feature_cols = [
        name
        for name in features_pdf
        if name not in ("market_id", "month_start", target_col)
    ]
    return {
        market: MarketExamples(
            feature_cols,
            rows[feature_cols].to_numpy(float),
            rows[target_col].to_numpy(),
            len(rows) * 4 // 5,
        )
        for market, rows in features_pdf.groupby("market_id")
        if len(rows) > 1
    }


def group_by_market(
    result: DataFrame | pa.Table, order="month_start"
) -> dict[int, pd.DataFrame]:
    """Split a job's result into one pandas DataFrame per market, sorted by ``order``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return dict(list(table.to_pandas().sort_values(order).groupby("market_id")))


def to_records(table: pa.Table) -> list[Row]:
    """Convert an Arrow table to Spark Rows, which support access by name and by position."""
    return [Row(**row) for row in table.to_pylist()]


def collect_sorted_rows(df, *order: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted by the given columns (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order or df.columns)).collect()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to nine digits."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    sort_cols = sorted(
        actual.column_names,
        key=lambda name: actual.schema.field(name).type == pa.float64(),
    )
    frames = [
        table.sort_by([(name, "ascending") for name in sort_cols]).to_pandas()
        for table in (actual, expected)
    ]
    pd.testing.assert_frame_equal(*frames, rtol=1e-9, atol=2e-9)
