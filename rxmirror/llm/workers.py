"""Run text transformations that have no built-in Spark function as Arrow UDFs in Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rxmirror.files import Folder
from rxmirror.functions.rows import unique_column_name
from rxmirror.scratch import new_temporary_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
_PACKAGE = Path(__file__).parents[1]


def configure_workers(spark: SparkSession) -> None:
    """Distribute this package to workers and limit the Arrow batch size, unless already set.

    Batches are kept small because these UDFs use tens of bytes of memory per byte of input text.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    # If the package isn't a directory, it was already submitted as an archive.
    if _PACKAGE.is_dir():
        _distribute_package(spark)


@cache
def _distribute_package(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_temporary_path(spark))
    name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    folder.put(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(name).uri)


def add_columns_by_batch(
    df: DataFrame,
    schema_ddl: str,
    func_factory: Callable[[], Callable[..., Sequence[pa.Array]]],
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to ``df`` without a shuffle, replacing same-named ones.

    Each task calls ``func_factory`` once to get a function that takes one Arrow array per input and
    returns one per new column. Only the input columns are serialized to Python.
    """
    configure_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = func_factory()
        for batch in batches:
            yield pa.StructArray.from_arrays(batch_func(*batch.flatten()), names)

    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    temp_to_output_names = {
        unique_column_name(df, f"new_{name}"): name for name in names
    }
    # The generator stops the optimizer from inlining the UDF into later filters and projections.
    new_columns = inline(F.array(compute(input_struct))).alias(*temp_to_output_names)
    return (
        df.select("*", new_columns)
        .drop(*names)
        .withColumnsRenamed(temp_to_output_names)
    )


def add_columns_by_row(
    df: DataFrame,
    schema_ddl: str,
    func_factory: Callable[[], Callable[..., tuple]],
    *inputs: Column,
) -> DataFrame:
    """Like ``add_columns_by_batch``, but the function maps a row's inputs to a tuple of outputs."""
    arrow_types = [
        to_arrow_type(field.dataType) for field in StructType.fromDDL(schema_ddl)
    ]

    def make_batch_func() -> Callable[..., list[pa.Array]]:
        row_func = func_factory()

        def compute(*arrays: pa.Array) -> list[pa.Array]:
            results = list(map(row_func, *(array.to_pylist() for array in arrays)))
            return [
                pa.array([row[i] for row in results], dtype)
                for i, dtype in enumerate(arrow_types)
            ]

        return compute

    return add_columns_by_batch(df, schema_ddl, make_batch_func, *inputs)
