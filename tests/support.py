"""Test helpers for reading tables into pandas and comparing results regardless of row order."""

import contextlib
import io
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickforge.operators.joins import BROADCAST_BYTES_CONF
from clickforge.operators.ordered import ROWS_PER_SLICE_CONF
from clickforge.sources import inputs
from clickforge.sources.stored import StoredTable


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextlib.contextmanager
def large_table_routes(spark):
    """Force the large-table code paths (salted shuffle joins, sliced windows) on small inputs."""
    spark.conf.set(BROADCAST_BYTES_CONF, "0")
    spark.conf.set(ROWS_PER_SLICE_CONF, "10")
    try:
        yield
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
        spark.conf.unset(ROWS_PER_SLICE_CONF)


@contextlib.contextmanager
def stopped_at(table, after_writing=False):
    """Inject a failure just before or after adding rows to ``table``; expect the block to raise."""
    original_add = StoredTable.add

    def add_or_fail(self, rows, tag):
        is_target = self.path.endswith(f"/{table}")
        if after_writing or not is_target:
            original_add(self, rows, tag)
        if is_target:
            raise Stopped("Stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(StoredTable, "add", add_or_fail)
        yield


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(data_dir, sql):
    """Run ``sql`` over the input tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in inputs.COLUMNS:
            connection.read_parquet(inputs.get_table_path(data_dir, table)).create_view(
                table
            )
        return pa.table(connection.sql(sql))


def read_pandas(data_dir, table):
    """Read an input table into pandas, using Arrow dtypes to keep nullable integers exact."""
    return pq.read_table(inputs.get_table_path(data_dir, table)).to_pandas(
        types_mapper=pd.ArrowDtype
    )


def read_train_and_test(data_dir):
    """Read and concatenate the train and test tables."""
    tables = {"train": inputs.TRAIN, "test": inputs.TEST}
    frames = [
        read_pandas(data_dir, table).assign(dataset=name)
        for name, table in tables.items()
    ]
    return pd.concat(frames, ignore_index=True)


def to_pandas(df):
    return df.toArrow().to_pandas()


def column(df, name, order_by="id"):
    """Collect the values of one column, sorted by the ``order_by`` column."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def _sort_table(table):
    non_float_columns = [
        f.name for f in table.schema if not pa.types.is_floating(f.type)
    ]
    sort_keys = [
        name
        for name in non_float_columns
        if not pa.types.is_list(table.schema.field(name).type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if not pa.types.is_list(expected_col.type):
            assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            series = (values.to_pandas() for values in (actual_col, expected_col))
            pd.testing.assert_series_equal(*series, rtol=1e-9, atol=1e-12, obj=name)
        else:
            mismatches = [
                p
                for p in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if p[0] != p[1]
            ]
            assert not mismatches[:3], name


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = pd.Series(labels).to_numpy(float)
    scores = pd.Series(scores).to_numpy(float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return ((positives > negatives).sum() + (positives == negatives).sum() / 2) / (
        positives.size * negatives.size
    )


def find_single_path(directory, pattern):
    """Return the only path under ``directory`` that matches ``pattern``."""
    (path,) = Path(directory).glob(pattern)
    return path
