"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from rxmirror.files import Folder
from rxmirror.session import get_broadcast_threshold, is_local

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_BYTES_PER_VALUE = 16


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="rxmirror-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return _local_temp_folder()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that outlives the application."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", prefix, path)
    return path


@cache
def _temporary_root(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).temporary_child().path


def new_temporary_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for output that only this application needs."""
    return f"{_temporary_root(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


def join_side(rows: DataFrame, size_bytes: float) -> DataFrame:
    """Return ``rows`` with a broadcast hint if the measured ``size_bytes`` is within the broadcast
    threshold, or a sort-merge join hint otherwise."""
    return (
        broadcast(rows)
        if size_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows.hint("merge")
    )


@dataclass(frozen=True)
class Saved:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    size: int
    totals: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the measured, uncompressed size in bytes is within the broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        return join_side(self.rows, self.size)

    def select(self, *columns: Column | str) -> "Saved":
        """Select or rename columns, keeping the original size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> "Saved":
        """Filter rows, then checkpoint and remeasure unless the input was already broadcastable."""
        filtered_df = self.rows.where(condition)
        return (
            replace(self, rows=filtered_df)
            if self.is_small
            else checkpoint_with_metrics(filtered_df)
        )


def checkpoint_with_metrics(rows: DataFrame, **metrics: Column) -> Saved:
    """Truncate lineage with a reliable checkpoint, the cheaper option for a few narrow columns."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return _materialize(rows, metrics, lambda df: df.checkpoint())


def written(rows: DataFrame, **metrics: Column) -> Saved:
    """Truncate lineage by writing Parquet, so later reads get column pruning and size statistics."""
    path = new_temporary_path(rows.sparkSession)
    return _materialize(rows, metrics, lambda df: write_and_read(df, path))


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: list[str] | None = None, **metrics: Column
) -> dict[str, Any]:
    """Write ``rows`` as Parquet and return aggregate metrics computed in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    observed_df.write.parquet(path, partitionBy=partition_by)
    return observation.get


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(observation, *(c.alias(name) for name, c in metrics.items())),
        observation,
    )


def _materialize(
    rows: DataFrame,
    metrics: dict[str, Column],
    write_fn: Callable[[DataFrame], DataFrame],
) -> Saved:
    size_metrics = {
        "_count": F.count("*"),
        "_size": F.sum(estimate_row_size(rows.schema)),
    }
    observed_df, observation = _observe(rows, {**size_metrics, **metrics})
    materialized_df = write_fn(observed_df)
    metric_values = dict(observation.get)
    return Saved(
        materialized_df,
        metric_values.pop("_count"),
        metric_values.pop("_size") or 0,
        metric_values,
    )


def estimate_row_size(schema: StructType) -> Column:
    """Return an expression that estimates a row's in-memory size in bytes."""
    size_exprs = [f"{_BYTES_PER_VALUE * len(schema)}L"]
    for field in schema:
        column = f"`{field.name}`"
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({column}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"8L * coalesce(array_size({column}), 0)")
        elif not isinstance(data_type, AtomicType):
            size_exprs.append(f"coalesce(octet_length(string({column})), 0)")
    return expr(" + ".join(size_exprs))
