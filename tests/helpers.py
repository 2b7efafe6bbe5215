"""Helpers for building test DataFrames and comparing results regardless of row order."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from rxmirror.layout import DRUG_RECORD
from rxmirror.sources import schemas
from rxmirror.sources.portal import RecordedPortal

MAIN_SCHEMA = schemas.main_schema(DRUG_RECORD)
STAGING_SCHEMA = schemas.staging_schema(DRUG_RECORD)


def june(day, hour=0, minute=0):
    return datetime(2025, 6, day, hour, minute)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` on a ``value`` column holding ``values``, preserving input order."""
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    rows = collect_dicts(
        df.select("place", expression.alias("result")).orderBy("place")
    )
    return [row["result"] for row in rows]


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, list):
        return tuple(map(_to_comparable, value))
    if isinstance(value, dict):
        return tuple(
            (name, _to_comparable(field_value)) for name, field_value in value.items()
        )
    return value


def _column_types(table: pa.Table):
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return [(column.name, column.dataType.simpleString()) for column in schema]


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    assert _column_types(actual) == _column_types(expected)
    actual_rows, expected_rows = (
        Counter(map(_to_comparable, table.to_pylist())) for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def query(data_dir, sql) -> pa.Table:
    """Run ``sql`` in DuckDB, with the dataset's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return a pass-through of ``df`` and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def make_registration(key, version=None, **fields):
    return {"sodangky": key, "lastmodificationtime": version, **fields}


def staged(arrival_id, key, version=None, staged_at=None, **fields):
    metadata = {
        "arrival_id": arrival_id,
        "batch_id": 1,
        "staged_at": staged_at or june(20),
    }
    return {**metadata, **make_registration(key, version, **fields)}


def sent(key, version=None, **fields):
    """Build a flat record, or the top level of a raw item, using the JSON field names."""
    version_str = version.isoformat() if isinstance(version, datetime) else version
    return {"soDangKy": key, "lastModificationTime": version_str, **fields}


def message(message_id, records, sent_at=None):
    payload = (
        records if isinstance(records, bytes | None) else json.dumps(records).encode()
    )
    return (message_id, sent_at or june(21), payload)


def deliver_messages(topic, *messages):
    topic.restore(make_df(topic.spark, schemas.MESSAGES, messages))


def body(*items):
    return json.dumps(
        {"result": {"totalCount": len(items), "items": items}}, ensure_ascii=False
    )


def portal(spark, runs, fetches):
    """Build a ``RecordedPortal`` from (run_id, job_name, total_count) runs and
    (run_id, skip_count, body) fetches. Fetches are timestamped one minute apart."""
    run_rows = [(run_id, job, june(30), None, count) for run_id, job, count in runs]
    fetch_rows = [
        (
            fetch_id,
            run_id,
            offset,
            june(30) + timedelta(minutes=fetch_id),
            200,
            10,
            response_body,
        )
        for fetch_id, (run_id, offset, response_body) in enumerate(fetches)
    ]
    return RecordedPortal(
        make_df(spark, schemas.RUNS, run_rows),
        make_df(spark, schemas.FETCHES, fetch_rows),
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash at a chosen point."""


@contextmanager
def crashing(owner, method, after=False):
    """Patch ``owner.method`` to raise ``SimulatedCrash``, before or ``after`` the original runs."""
    original = getattr(owner, method)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(method)

    with mock.patch.object(owner, method, crash):
        with pytest.raises((SimulatedCrash, StreamingQueryException), match=method):
            yield
