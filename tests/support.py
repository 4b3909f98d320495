"""Test helpers for building small input datasets and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyguard.sources.schema import BRONZE_SCHEMA, SOURCE_FIELDS

START = datetime(2024, 1, 1)
HEADER = ",".join(SOURCE_FIELDS)

_TEXT = pa.string()
_MONEY = pa.float64()
_INT = pa.int32()
_TIME = pa.timestamp("us")
_BRONZE_SCHEMA = {
    "step": _INT,
    "type": _TEXT,
    "amount": _MONEY,
    "nameOrig": _TEXT,
    "oldbalanceOrg": _MONEY,
    "newbalanceOrig": _MONEY,
    "nameDest": _TEXT,
    "oldbalanceDest": _MONEY,
    "newbalanceDest": _MONEY,
    "isFraud": _INT,
    "isFlaggedFraud": _INT,
    "ingestion_timestamp": _TIME,
    "source_file": _TEXT,
}
TABLE_SCHEMAS = {
    "transactions_raw": _BRONZE_SCHEMA,
    "transactions_incoming": _BRONZE_SCHEMA,
    "transactions_restated": _BRONZE_SCHEMA,
    "transactions_timed": {**_BRONZE_SCHEMA, "event_time": _TIME},
    "transactions_extended": {
        "channel": _TEXT,
        "fee": _MONEY,
        **{
            name: dtype
            for name, dtype in reversed(_BRONZE_SCHEMA.items())
            if name != "isFlaggedFraud"
        },
        "memo": _TEXT,
    },
    "landing_lines": {
        "file_name": _TEXT,
        "line_no": pa.int64(),
        "landed_at": _TIME,
        "line_text": _TEXT,
    },
    "account_lookups": {
        "lookup_id": pa.int64(),
        "account_id": _TEXT,
        "from_date": pa.date32(),
        "to_date": pa.date32(),
    },
    "quality_rules": {
        "rule_id": pa.int64(),
        "rule_set": _TEXT,
        "rule_name": _TEXT,
        "description": _TEXT,
        "rule_condition": _TEXT,
        "on_violation": _TEXT,
    },
    "mask_policies": {
        "reader_role": _TEXT,
        "orig_treatment": _TEXT,
        "dest_treatment": _TEXT,
    },
    "job_settings": {
        "environment": _TEXT,
        "high_value_threshold": _MONEY,
        "velocity_window_hours": _INT,
        "fraud_score_threshold": _MONEY,
    },
}


def at(**offset):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def tx(**fields):
    """Build a valid, low-value, non-fraud synthetic transfer, with ``fields`` as overrides."""
    return {
        "step": 1,
        "type": "TRANSFER",
        "amount": 100.0,
        "nameOrig": "C1",
        "oldbalanceOrg": 500.0,
        "newbalanceOrig": 400.0,
        "nameDest": "C2",
        "oldbalanceDest": 50.0,
        "newbalanceDest": 150.0,
        "isFraud": 0,
        "isFlaggedFraud": 0,
        "ingestion_timestamp": at(minutes=20),
        "source_file": "a.csv",
        **fields,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), pa.schema(TABLE_SCHEMAS[table_name].items())
    )


def bronze(spark, rows):
    return spark.createDataFrame(
        make_arrow_table("transactions_raw", rows), BRONZE_SCHEMA
    )


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir, table_name="transactions_raw"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def csv_line(row):
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in SOURCE_FIELDS
    )


def write_landing_csv(folder, file_name, rows):
    """Write the rows as a CSV file in a landing folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, file_name).write_text(
        "\n".join([HEADER, *map(csv_line, rows)]) + "\n", "utf-8"
    )


def make_landing_lines(file_name, landed_at, lines, header=HEADER):
    """Build the ``landing_lines`` rows for one file."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": line,
        }
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def sql(data_dir, statement):
    """Run a DuckDB statement over the tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def bag(frame, *columns):
    """Collect a DataFrame, or the selected columns, as a multiset of row tuples."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def assert_matches_sql(frame, data_dir, statement):
    columns, rows = sql(data_dir, statement)
    assert frame.columns == columns, f"{frame.columns} instead of {columns}"
    actual, expected = bag(frame), Counter(rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def get_executed_plan(frame):
    """Execute a DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, options):
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
