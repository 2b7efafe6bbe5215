"""Parquet tables with atomic commits.

Every write atomically commits a new folder, and existing files are never modified or deleted.
Readers therefore see a consistent snapshot from before or after a write, and a DataFrame that
was read earlier stays valid. ``obsolete_paths`` lists what a retention job can safely delete.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from itertools import takewhile
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from rxmirror.files import ConcurrentWriteError, Folder, NumberedPaths
from rxmirror.functions.rows import any_of
from rxmirror.operators.merge import semi_join, anti_join
from rxmirror.scratch import join_side, estimate_row_size, write_with_metrics
from rxmirror.session import run_concurrently

_DEFINITION = "_definition"
_FORMAT_VERSION = 2


class SchemaError(ValueError):
    """A DataFrame or stored table doesn't match the expected schema."""


class KeyRuleError(ValueError):
    """A write was rejected because of null or duplicate keys. The table is unchanged."""


class _EmptyUpsert(Exception):
    """Aborts the pending commit of an upsert that has no rows."""


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key columns.

    Writes may include any of the ``optional`` columns, and reads return them only on request.
    Key columns can't be null unless ``null_is_value`` is set. A keyed table is bucketed by the
    key columns named in ``bucket_by``, which defaults to all of them.
    """

    schema: StructType
    keys: Sequence[str] = ()
    optional: StructType = field(default_factory=StructType)
    null_is_value: bool = False
    bucket_by: Sequence[str] = ()

    @classmethod
    def of(cls, ddl: str, *keys: str, bucket_by: Sequence[str] = ()) -> "TableSpec":
        """Build a spec from a DDL string such as ``"job_name string, runs bigint"``."""
        return cls(StructType.fromDDL(ddl), keys, bucket_by=bucket_by)

    def schema_with(self, *optional_cols: str) -> StructType:
        return StructType(
            [*self.schema, *(self.optional[name] for name in optional_cols)]
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Validate the column names and types of ``rows`` and put its columns in table order."""
        optional_cols = [name for name in self.optional.names if name in rows.columns]
        expected = _column_types(self.schema_with(*optional_cols))
        actual = _column_types(rows.schema)
        if expected != actual:
            missing = sorted(expected.items() - actual.items())
            unexpected = sorted(actual.items() - expected.items())
            raise SchemaError(
                f"missing columns {missing}, unexpected columns {unexpected}"
            )
        if rows.columns == list(expected):
            return rows
        return rows.selectExpr(*(f"`{name}`" for name in expected))


class _Table:
    KIND: str

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.spec = spec
        self._is_created = False

    @classmethod
    def ensure(cls, spark: SparkSession, path: str, spec: TableSpec) -> Self:
        """Return the table at ``path``, creating it if it doesn't exist."""
        table = cls(spark, path, spec)
        table.create()
        return table

    def create(self) -> bool:
        """Create an empty table if it doesn't exist. Return whether it was created."""
        definition = {
            "kind": self.KIND,
            "format": _FORMAT_VERSION,
            "columns": _column_types(self.spec.schema),
            "keys": list(self.spec.keys),
            "bucket_by": list(self.spec.bucket_by),
        }
        definition_folder = self.folder.child(_DEFINITION)
        is_new = not definition_folder.exists()
        if is_new:
            self.folder.commit_note(_DEFINITION, definition)
        elif definition_folder.note() != definition:
            raise SchemaError(
                f"{self.folder.path} holds a different table: {definition_folder.note()}"
            )
        self._is_created = True
        return is_new

    def _require_created(self) -> None:
        if self._is_created:
            return
        definition_folder = self.folder.child(_DEFINITION)
        if not definition_folder.exists():
            raise FileNotFoundError(f"no table was created at {self.folder.path}")
        if definition_folder.note().get("format") != _FORMAT_VERSION:
            raise SchemaError(f"{self.folder.path} was written in another format")
        self._is_created = True

    def _write(self, rows: DataFrame, path: str, **metric_exprs: Column) -> dict:
        """Write ``rows``, enforcing the schema and non-null keys, and return the write metrics."""
        required_keys = () if self.spec.null_is_value else self.spec.keys
        null_key_expr = count_if(any_of(isnull(key) for key in required_keys))
        metrics = write_with_metrics(
            self.spec.conform(rows), path, keyless=null_key_expr, **metric_exprs
        )
        if null_key_count := metrics.pop("keyless"):
            raise KeyRuleError(
                f"{self.folder.path} needs a key {list(required_keys)}: {null_key_count} rows have none"
            )
        return metrics

    def _paths(self, names: Sequence[str]) -> list[str]:
        return [f"{self.folder.path}/{name}" for name in names]

    def _scan(
        self, names: Sequence[str], optional_cols: Sequence[str] = ()
    ) -> DataFrame:
        return self.spark.read.schema(self.spec.schema_with(*optional_cols)).parquet(
            *self._paths(names)
        )


@dataclass(frozen=True)
class Bucket:
    """The base and patch folders of one bucket of a keyed table, with their estimated sizes."""

    base: str | None = None
    base_rows: float = 0
    patch: str | None = None
    patch_rows: float = 0
    patch_key_bytes: float = 0

    def plus(self, rows: float, key_bytes: float) -> "Bucket":
        rows = self.patch_rows + rows
        key_bytes = self.patch_key_bytes + key_bytes
        return replace(self, patch_rows=rows, patch_key_bytes=key_bytes)


@dataclass(frozen=True)
class _PendingChange:
    """Uncommitted rows in the ``draft`` folder of a ``version``, with their write metrics."""

    rows: DataFrame
    draft: str
    version: str
    count: int
    key_bytes: int
    touched: Sequence[int]


class KeyedTable(_Table):
    """A versioned table with one row per key, where write cost scales with the size of the change.

    Rows are hash-bucketed by key, and the number of buckets increases as the table grows. An
    upsert merges its rows into the small *patch* (a merge-on-read delta) of each affected bucket.
    A bucket is compacted only when its patch exceeds ``MAX_PATCH_SHARE`` of a full bucket.

    For optimistic concurrency control, a read-modify-write passes the version it read as
    ``based_on``. If another writer has committed since, the write fails with
    ``ConcurrentWriteError`` instead of overwriting that commit.
    """

    KIND = "keyed"
    BUCKET_ROWS = 500_000
    MAX_PATCH_SHARE = 0.1
    _WRITTEN, _FILED = "written", "filed"

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path, spec)
        self._versions = NumberedPaths(self.folder, "versions")

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        self._require_created()
        return self._versions.last() or 0

    def note(self, version: int | None = None) -> dict:
        """Return the commit metadata of ``version``, which defaults to the current version.

        Entries under the ``lasting`` key are carried forward to every later version.
        """
        version = self._or_current(version)
        if version == 0:
            return {"buckets": [astuple(Bucket())], "lasting": {}}
        return self.folder.child(self._versions[version]).note()

    def buckets(self, version: int | None = None) -> list[Bucket]:
        return [Bucket(*entry) for entry in self.note(version)["buckets"]]

    def read(self, *optional_cols: str, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of ``version``."""
        return self._read(self.buckets(version), optional_cols)

    def read_around(
        self, keys: DataFrame, *optional_cols: str, version: int | None = None
    ) -> DataFrame:
        """Like ``read``, but pruned to the buckets that the rows of ``keys`` hash to."""
        buckets = self.buckets(version)
        if len(buckets) > 1:
            bucket_ids = (
                keys.select(self._bucket_number(len(buckets))).distinct().collect()
            )
            buckets = [buckets[bucket_id] for (bucket_id,) in bucket_ids]
        return self._read(buckets, optional_cols)

    def read_all_columns(self, version: int | None = None) -> DataFrame:
        return self.read(*self.spec.optional.names, version=version)

    def read_written(self, version: int, *optional_cols: str) -> DataFrame:
        """Read only the input rows of the write that created ``version``."""
        return self._scan([f"{self._versions[version]}/{self._WRITTEN}"], optional_cols)

    def insert(self, rows: DataFrame) -> int:
        """Insert rows, all of which must have new keys. Like all writes, return the new version."""
        version = self.version()
        rows = self.spec.conform(rows)
        if version:
            # Union in existing rows with the same keys, so the uniqueness check rejects the write.
            existing_df = self.read_around(rows, version=version)
            conflicts_df = semi_join(existing_df, rows, self.spec.keys)
            rows = rows.unionByName(conflicts_df, allowMissingColumns=True)
        return self.upsert(rows, version)

    def replace(self, rows: DataFrame, based_on: int | None = None, **metadata) -> int:
        """Overwrite the table with ``rows``, recording ``metadata`` in the same commit."""
        return self._commit(
            rows, self._or_current(based_on), metadata, keep_stored=False
        )

    def upsert(
        self,
        changes: DataFrame,
        based_on: int | None = None,
        distinct: bool = False,
        **metadata,
    ) -> int:
        """Insert or replace rows by key, recording ``metadata`` in the same commit.

        ``changes`` is evaluated once. With no rows and no metadata, no version is created. If the
        rows are already unique by key, set ``distinct`` to skip the uniqueness check's shuffle.
        """
        version = self._or_current(based_on)
        try:
            return self._commit(
                changes, version, metadata, keep_stored=True, distinct=distinct
            )
        except _EmptyUpsert:
            return version

    def obsolete_paths(self) -> list[str]:
        """Return the older versions, or parts of them, that the current one doesn't reference."""
        versions = self._versions.after(0)
        current_buckets = self.buckets(max(versions, default=0))
        referenced = {
            name for bucket in current_buckets for name in (bucket.base, bucket.patch)
        }
        obsolete = []
        for version in map(self._versions.__getitem__, versions[:-1]):
            parts = [
                f"{folder}/{name}"
                for folder in (version, f"{version}/{self._FILED}")
                for name in self.folder.child(folder).names(self._WRITTEN, "bucket_no=")
            ]
            unreferenced = [part for part in parts if part not in referenced]
            obsolete += [version] if unreferenced == parts else unreferenced
        return self._paths(obsolete)

    def _or_current(self, version: int | None) -> int:
        return self.version() if version is None else version

    def _bucket_number(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(*(self.spec.bucket_by or self.spec.keys)), lit(num_buckets)
        )

    def _read(
        self, buckets: Collection[Bucket], optional_cols: Sequence[str]
    ) -> DataFrame:
        """Merge buckets on read. Only patched ones need a join, and small patches avoid a shuffle."""
        rows = self._scan(
            [b.base for b in buckets if b.base and not b.patch], optional_cols
        )
        if patched := [bucket for bucket in buckets if bucket.patch]:
            patch_df = self._scan([bucket.patch for bucket in patched], optional_cols)
            key_bytes = sum(bucket.patch_key_bytes for bucket in patched)
            base_df = self._scan(
                [bucket.base for bucket in patched if bucket.base], optional_cols
            )
            rows = rows.union(self._overlay(base_df, patch_df, key_bytes))
        return rows

    def _overlay(
        self, rows: DataFrame, changes: DataFrame, key_bytes: float
    ) -> DataFrame:
        changed_keys = join_side(changes.select(*self.spec.keys), key_bytes)
        return anti_join(rows, changed_keys, self.spec.keys).union(changes)

    def _commit(
        self,
        rows: DataFrame,
        based_on: int,
        metadata: dict,
        keep_stored: bool,
        distinct: bool = False,
    ) -> int:
        spec = self.spec
        prev_metadata = self.note(based_on)
        name = self._versions[based_on + 1]
        buckets = (
            [Bucket(*entry) for entry in prev_metadata["buckets"]]
            if keep_stored
            else [Bucket()]
        )
        new_metadata = {
            **metadata,
            "lasting": prev_metadata["lasting"] | metadata.get("lasting", {}),
        }
        with self.folder.commit(name, new_metadata) as temp_path:
            path = f"{temp_path}/{self._WRITTEN}"
            metrics = self._write(
                rows,
                path,
                count=F.count("*"),
                key_bytes=F.sum(
                    estimate_row_size(
                        StructType([spec.schema[key] for key in spec.keys])
                    )
                ),
                touched=collect_set(self._bucket_number(len(buckets))),
            )
            if metrics["count"]:
                reader = self.spark.read.schema(spec.schema_with(*spec.optional.names))
                change = _PendingChange(
                    reader.parquet(path), temp_path, name, **metrics
                )
                _, buckets = run_concurrently(
                    self.spark,
                    lambda: distinct or self._refuse_repeats(change.rows),
                    lambda: self._merge(change, buckets),
                )
            elif keep_stored and not metadata:
                raise _EmptyUpsert
            new_metadata["buckets"] = [astuple(bucket) for bucket in buckets]
        return based_on + 1

    def _merge(self, change: _PendingChange, buckets: list[Bucket]) -> list[Bucket]:
        """Apply a change by patching or rewriting buckets, and return the full bucket list."""
        max_rows = change.count + sum(
            bucket.base_rows + bucket.patch_rows for bucket in buckets
        )
        if max_rows > 2 * self.BUCKET_ROWS * len(buckets):
            affected_ids = range(int(max_rows // self.BUCKET_ROWS))
            to_rewrite, patched, buckets = buckets, {}, [Bucket()] * len(affected_ids)
        else:
            affected_ids, max_patch_rows = (
                change.touched,
                self.MAX_PATCH_SHARE * self.BUCKET_ROWS,
            )
            size_per_bucket = change.count / len(affected_ids), change.key_bytes / len(
                affected_ids
            )
            updated = {
                bucket_id: buckets[bucket_id].plus(*size_per_bucket)
                for bucket_id in affected_ids
            }
            patched = {
                n: b
                for n, b in updated.items()
                if b.base and b.patch_rows <= max_patch_rows
            }
            to_rewrite = [
                replace(b, base=None) if n in patched else b for n, b in updated.items()
            ]

        rows = change.rows
        if any(bucket.base or bucket.patch for bucket in to_rewrite):
            existing_df = self._read(to_rewrite, self.spec.optional.names)
            rows = self._overlay(existing_df, rows, change.key_bytes)
        if rows is change.rows and len(affected_ids) == 1:
            folders = {affected_ids[0]: self._WRITTEN}
            base_rows = change.count
        else:
            folders, base_rows = self._file(
                rows, change.draft, len(buckets), affected_ids, patched
            )

        buckets, num_bases = list(buckets), len(folders) - len(patched)
        for bucket_id, folder in folders.items():
            path = f"{change.version}/{folder}"
            if bucket_id in patched:
                buckets[bucket_id] = replace(patched[bucket_id], patch=path)
            else:
                buckets[bucket_id] = Bucket(path, base_rows / num_bases)
        return buckets

    def _file(
        self,
        rows: DataFrame,
        temp_path: str,
        num_buckets: int,
        affected_ids: Sequence[int],
        patched: Collection,
    ) -> tuple[Mapping[int, str], int]:
        """Write rows partitioned by bucket. Return the folder names and the base row count."""
        path = f"{temp_path}/{self._FILED}"
        if len(affected_ids) == 1:
            metrics = write_with_metrics(
                rows, f"{path}/bucket_no={affected_ids[0]}", count=F.count("*")
            )
        else:
            bucketed_df = rows.withColumn("bucket_no", self._bucket_number(num_buckets))
            rebalanced_df = bucketed_df.hint("rebalance", "bucket_no")
            is_base_row = expr(
                f"bucket_no NOT IN ({', '.join(map(str, [-1, *patched]))})"
            )
            metrics = write_with_metrics(
                rebalanced_df, path, ["bucket_no"], count=count_if(is_base_row)
            )
        names = Folder(self.spark, path).names("bucket_no=")
        return {int(n.partition("=")[2]): f"{self._FILED}/{n}" for n in names}, metrics[
            "count"
        ]

    def _refuse_repeats(self, rows: DataFrame) -> None:
        duplicates_df = rows.groupBy(*self.spec.keys).count().where("count > 1")
        if top_duplicate := duplicates_df.orderBy(desc("count")).first():
            *key, count = top_duplicate
            raise KeyRuleError(
                f"{self.folder.path} needs a unique key: {count} rows have {key}"
            )


@dataclass(frozen=True)
class _BatchListing:
    """A batch table's folders above its high-water marks, with the latest retirement state.

    ``marks`` maps each series to its high-water mark, up to which all parts are retired.
    ``retired`` names the remaining retired parts.
    """

    numbers: dict[str, list[int]]
    names: list[str]
    marks: dict[str, int]
    retired: set[str]
    last_retirement: int


class BatchTable(_Table):
    """A table built by appending named batches. Duplicate keys are allowed.

    Each batch name is accepted once, so appends are idempotent. Any number of writers may append
    while one job retires (logically deletes) batches. A stream names its batches in ascending
    order as members of a ``NumberedPaths`` series, and retired ones are never listed again.
    """

    KIND = "batches"
    _BATCH, _STREAM, _RETIREMENTS = "batch-", "stream-", "retirements"

    def append(self, rows: DataFrame, name: str, **metadata) -> bool:
        """Append a batch unless its name was already used. Return whether it was appended."""
        self._require_created()
        if self.has_batch(name):
            return False
        with self.folder.commit(self._part(name), metadata) as temp_path:
            metadata.update(self._write(rows, temp_path))
        return True

    def has_batch(self, name: str) -> bool:
        return self.folder.child(self._part(name)).exists()

    def read_batch(self, name: str, *optional_cols: str) -> DataFrame:
        return self._scan([self._part(name)], optional_cols)

    def parts(self) -> list[str]:
        """Return the table's active folders, with each stream's folders in batch order."""
        listing = self._listing()
        return [name for name in listing.names if name not in listing.retired]

    def note(self, part: str) -> dict:
        """Return the commit metadata of ``part``."""
        return self.folder.child(part).note()

    def read(
        self, *optional_cols: str, parts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or only the given ``parts``."""
        return self._scan(self.parts() if parts is None else parts, optional_cols)

    def retire(
        self, parts: Sequence[str], replacement: DataFrame | None = None, **metadata
    ) -> None:
        """Logically delete ``parts`` and add ``replacement``, if given, in one atomic commit."""
        listing = self._listing()
        active_parts = set(listing.names) - listing.retired
        if replacement is not None and not active_parts.issuperset(parts):
            raise ConcurrentWriteError(
                f"another job retired parts of {self.folder.path} first"
            )
        retired = (listing.retired | set(parts)) & set(listing.names)
        high_water_marks = dict(listing.marks)
        for series, numbers in listing.numbers.items():
            number_by_part = {
                NumberedPaths.member(series, number): number for number in numbers
            }
            for part in list(takewhile(retired.__contains__, number_by_part)):
                retired.remove(part)
                high_water_marks[series] = number_by_part[part]
        name = NumberedPaths.member(self._RETIREMENTS, listing.last_retirement + 1)
        if replacement is None:
            retired.add(name)
        metadata |= {"marks": high_water_marks, "retired": sorted(retired)}
        with self.folder.commit(name, metadata) as temp_path:
            if replacement is not None:
                metadata.update(self._write(replacement, temp_path))

    def obsolete_paths(self) -> list[str]:
        """Return the retired parts, except the one that holds the latest retirement metadata."""
        listing = self._listing()
        obsolete = listing.retired & set(listing.names)
        for name, high_water_mark in listing.marks.items():
            series = NumberedPaths(self.folder, name)
            obsolete.update(
                series[number]
                for number in series.after(-1)
                if number <= high_water_mark
            )
        obsolete.discard(
            NumberedPaths.member(self._RETIREMENTS, listing.last_retirement)
        )
        return self._paths(sorted(obsolete))

    def _part(self, name: str) -> str:
        if "/" in name and not NumberedPaths.has_form(name):
            raise ValueError(f"a batch can't be named {name}")
        return (self._STREAM if "/" in name else self._BATCH) + name

    def _listing(self) -> _BatchListing:
        self._require_created()
        retirements = NumberedPaths(self.folder, self._RETIREMENTS)
        last_retirement = retirements.last() or 0
        metadata = (
            self.note(retirements[last_retirement])
            if last_retirement
            else {"marks": {}, "retired": []}
        )
        entries = self.folder.names(self._BATCH, self._STREAM)
        numbers = {
            name: NumberedPaths(self.folder, name).after(
                metadata["marks"].get(name, -1)
            )
            for name in (self._RETIREMENTS, *entries)
            if not name.startswith(self._BATCH)
        }
        # A concurrently committed replacement must not be listed alongside the parts it replaces.
        numbers[self._RETIREMENTS] = [
            n for n in numbers[self._RETIREMENTS] if n <= last_retirement
        ]
        names = [name for name in entries if name.startswith(self._BATCH)]
        names += (
            NumberedPaths.member(name, n)
            for name, part_numbers in numbers.items()
            for n in part_numbers
        )
        return _BatchListing(
            numbers, names, metadata["marks"], set(metadata["retired"]), last_retirement
        )


class StagingTable(BatchTable):
    """A batch table that records each part's maximum ``arrival_id`` at write time."""

    def last_arrival(self) -> int | None:
        """Return the maximum ``arrival_id``, scanning only the parts whose metadata lacks it."""
        part_metadata = {part: self.note(part) for part in self.parts()}
        arrival_ids = [
            metadata.get("last_arrival") for metadata in part_metadata.values()
        ]
        if parts_to_scan := [
            part
            for part, metadata in part_metadata.items()
            if "last_arrival" not in metadata
        ]:
            arrival_ids.append(
                self.read(parts=parts_to_scan).agg(F.max("arrival_id")).first()[0]
            )
        return max(
            (arrival_id for arrival_id in arrival_ids if arrival_id is not None),
            default=None,
        )

    def _write(self, rows: DataFrame, path: str, **metric_exprs: Column) -> dict:
        return super()._write(
            rows, path, last_arrival=F.max("arrival_id"), **metric_exprs
        )


def list_obsolete_paths(spark: SparkSession, location: str) -> list[str]:
    """Return the obsolete paths of every table directly under ``location``."""
    table_types = {
        table_type.KIND: table_type for table_type in (KeyedTable, BatchTable)
    }
    parent, paths = Folder(spark, location), []
    for folder in map(parent.child, parent.names("")):
        if folder.child(_DEFINITION).exists():
            table_type = table_types[folder.child(_DEFINITION).note()["kind"]]
            paths += table_type(
                spark, folder.path, TableSpec(StructType())
            ).obsolete_paths()
    return paths
