"""Folder utilities with atomic commits, for any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

_DRAFTS_DIR = "_drafts"
_METADATA_FILE = "_note.json"
_MIN_SPLIT_BYTES = 4 << 20


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed to the same path."""


@cache
def _get_jvm_member(jvm, *names: str):
    """Resolve a JVM class or static method. Cached, because each lookup makes Py4J calls."""
    return reduce(getattr, names, jvm)


class Folder:
    """A folder that may contain data files and a small JSON metadata file."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = _get_jvm_member(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = (
            parent._files
            if parent
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't use Spark's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, *prefixes: str) -> list[str]:
        """Return the sorted names of the entries that start with one of ``prefixes``."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid a slow Py4J round trip per entry.
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._path)
        paths = _get_jvm_member(jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths")(
            statuses
        )
        path_seq = _get_jvm_member(
            jvm, "scala.collection.immutable.ArraySeq", "unsafeWrapArray"
        )(paths)
        names = (
            path.rpartition("/")[2]
            for path in path_seq.mkString("\n").split("\n")
            if path
        )
        return sorted(name for name in names if name.startswith(prefixes))

    def size(self) -> int:
        """Return the total size in bytes of the folder or file at this path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def make(self) -> None:
        self._files.mkdirs(self._path)

    def set_time(self, mtime_ms: int) -> bool:
        """Set the modification time, and return whether the file system stored it exactly."""
        self._files.setTimes(self._path, mtime_ms, -1)
        return self._files.getFileStatus(self._path).getModificationTime() == mtime_ms

    def keeps_times(self) -> bool:
        """Check whether modification times can be set with millisecond precision."""
        probe = self.child(_DRAFTS_DIR).temporary_child()
        return probe.set_time(1001)

    def note(self) -> dict:
        with closing(self._files.open(self.child(_METADATA_FILE)._path)) as stream:
            return json.loads(stream.readAllBytes())

    def put(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self.child(name)._path, False)) as stream:
            stream.write(content)

    @contextmanager
    def commit(self, name: str, metadata: dict | None = None) -> Iterator[str]:
        """Yield a hidden temporary path, and commit it as the child ``name`` if the block succeeds.

        The commit is a single atomic rename, so readers never see partial output. The rename never
        overwrites, so only the first of several concurrent writers to the same name succeeds. The
        block may still update ``metadata``, which is written on exit.
        """
        temp_dir = self.child(f"{_DRAFTS_DIR}/{uuid.uuid4().hex}")
        try:
            yield temp_dir.path
            temp_dir.put(_METADATA_FILE, json.dumps(metadata or {}).encode())
            if "/" in name:
                self.child(name.rpartition("/")[0]).make()
            temp_dir._rename(self.child(name))
        except Exception:
            self._files.delete(temp_dir._path, True)
            raise

    def commit_note(self, name: str, metadata: dict) -> None:
        """Commit a child folder that contains only a metadata file."""
        with self.commit(name, metadata):
            pass

    def _rename(self, target: "Folder") -> None:
        if not target.exists():
            if not self._files.rename(self._path, target._path):
                raise OSError(f"could not rename {self.path} to {target.path}")
            # If the target was created concurrently, the rename moved this folder inside it.
            nested_dir = target.child(self._path.getName())
            if not nested_dir.exists():
                return
            self._files.rename(nested_dir._path, self._path)
        raise ConcurrentWriteError(f"{target.path} was committed by another writer")

    def temporary_child(self) -> "Folder":
        """Create a uniquely named child folder that is deleted when the application exits."""
        child = self.child(f"temporary-{uuid.uuid4().hex}")
        child.make()
        self._files.deleteOnExit(child._path)
        return child


class NumberedPaths:
    """The numbered children of a folder, such as ``versions/000000/01/23`` for number 123.

    Paths are sharded by digit group, so the latest entries can be found without a full listing.
    """

    _DEPTH = 3

    def __init__(self, folder: Folder, name: str):
        self.folder = folder
        self.name = name

    @staticmethod
    def member(prefix: str, number: int) -> str:
        """Return the path for ``number`` under ``prefix``, relative to the folder."""
        return f"{prefix}/{number // 10_000:06d}/{number // 100 % 100:02d}/{number % 100:02d}"

    @staticmethod
    def has_form(name: str) -> bool:
        """Check whether ``name`` matches the path format produced by ``member``."""
        return re.fullmatch(r"[^/]+/\d{6}/\d\d/\d\d", name) is not None

    def __getitem__(self, number: int) -> str:
        return self.member(self.name, number)

    def last(self) -> int | None:
        return next(self._descending(), None)

    def after(self, number: int) -> list[int]:
        """Return the existing numbers greater than ``number``, in ascending order."""
        return sorted(takewhile(lambda n: n > number, self._descending()))

    def _descending(self, *segments: str) -> Iterator[int]:
        if len(segments) == self._DEPTH:
            yield int("".join(segments))
            return
        shard_dir = self.folder.child("/".join([self.name, *segments]))
        for name in reversed(shard_dir.names(*"0123456789")):
            yield from self._descending(*segments, name)


def repartition_if_few_splits(df: DataFrame, path: str, by: str) -> DataFrame:
    """Repartition ``df``, read from ``path``, if its input splits would use at most half the cores.

    Spark sizes tasks by bytes on disk, but JSON compresses about tenfold and is slow to parse.
    Inputs that are large enough are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = Folder(df.sparkSession, path).size() // _MIN_SPLIT_BYTES + 1
    return df.repartition(num_cores, by) if 2 * num_splits <= num_cores else df
