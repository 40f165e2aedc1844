"""Helpers for building inputs and comparing results."""

from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank import schemas

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


def parametrize_job(job, *datasets):
    """Parametrize a test to check the ``result`` of one job on each of the given datasets."""
    return pytest.mark.parametrize(
        ("job", "dataset"), [(job, name) for name in datasets], ids=datasets
    )


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def write_table(path, schema, rows):
    """Write tuples as a Parquet file with one of the declared schemas."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_dataset(data_dir, **tables):
    """Write every declared table to a dataset directory; omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_table(f"{data_dir}/{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def read(data_dir, name):
    """Read one table from a dataset directory as a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_valid_ratings(data_dir, *table_names):
    """Concatenate the given rating tables, keeping only ratings from 0.5 to 5."""
    ratings = pd.concat(
        [
            read(data_dir, name)[[*schemas.TRIPLE_COLUMNS, "rated_sec"]]
            for name in table_names
        ]
    )
    return ratings[ratings.rating.between(0.5, 5)].reset_index(drop=True)


def vectors(factors):
    """Convert a Spark or pandas DataFrame of id and ``features`` to a dict of NumPy vectors."""
    pdf = factors if isinstance(factors, pd.DataFrame) else factors.toPandas()
    return {
        key: np.array(vector, float)
        for key, vector in zip(pdf.iloc[:, 0], pdf.features)
    }


def to_sorted_rows(table):
    """Return Spark or Arrow rows as tuples, sorted in an order robust to floating-point error."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a table matches another table or a list of tuples, ignoring row order."""
    expected = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_rows(expected)
    )
    actual = to_sorted_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, abs=tolerance, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:020.6f}" for value in row if isinstance(value, float)
    ]
