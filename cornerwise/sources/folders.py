"""Versioned output and scratch storage on any file system that Spark supports.

Outputs are never overwritten in place. Each write creates the next numbered version inside the
output directory (``matchups/v000002``), and readers use the latest version with a success marker.
An interrupted write therefore leaves the previous result readable, and no job has to delete anything
at a user-supplied path. An `AtomicExport`, intended for external tools, exposes only its current files.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

SUCCESS_MARKER = "_SUCCESS"
CURRENT_EXPORT_DIR = "export=current"
_VERSION_PATTERN = re.compile(r"v\d{6}")
_COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_complete(self) -> bool:
        """Return whether this directory itself contains a success marker."""
        return self._files.exists(self._handle.suffix(f"/{SUCCESS_MARKER}"))

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._files.createNewFile(self._handle.suffix(f"/{name}"))

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._handle).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._handle.suffix(f"/{pattern}")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def versions(self) -> list[str]:
        """Return the names of all versions, including uncommitted ones, oldest first."""
        return list(filter(_VERSION_PATTERN.fullmatch, self.names("v[0-9]*")))

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        newest_first = map(self.child, reversed(self.versions()))
        return next(
            (version.path for version in newest_first if version.is_complete()), None
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Write a new version with `write_fn` and return its path. It becomes current once committed."""
        return self._new_version()._filled(write_fn).path

    def _new_version(self, skip: int = 0) -> "Folder":
        last_version = max((int(version[1:]) for version in self.versions()), default=0)
        return self.child(f"v{last_version + 1 + skip:06d}")

    def _filled(self, write_fn: Callable[[str], None]) -> "Folder":
        write_fn(self.path)
        self.touch(SUCCESS_MARKER)
        return self


class AtomicExport(Folder):
    """An output directory that exposes only the latest committed write, so that any tool can load it.

    Spark's own committer writes the files to the subdirectory `current_dir`. Its default name follows the
    partition naming convention, so readers discover it. A replacement is staged under `_versions`, which
    readers skip because of the leading underscore, and then swapped in with two renames regardless of file
    count. Reads never move files: after a failure between the renames, they use the staged replacement in place.
    """

    def __init__(
        self, spark: SparkSession, path: str, current_dir: str = CURRENT_EXPORT_DIR
    ):
        super().__init__(spark, path)
        self._shown = self.child(current_dir)
        self._history = self.child("_versions")

    def is_begun(self) -> bool:
        """Return whether any write has started, committed or not."""
        return self._shown.exists() or self._history.exists()

    def current(self) -> str | None:
        return (
            self._shown.path if self._shown.is_complete() else self._history.current()
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        if not self._shown.exists():
            return self._shown._filled(write_fn).path
        archive_dir = self._history._new_version()
        staging_dir = self._history._new_version(skip=1)
        staging_dir._filled(write_fn)
        self._shown.move_to(archive_dir)
        staging_dir.move_to(self._shown)
        return self._shown.path


def find_committed_output(spark: SparkSession, path: str) -> str | None:
    """Return the location of the latest committed write to the table or export at `path`, or None."""
    return AtomicExport(spark, path).current() or Folder(spark, path).current()


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the current version of `path`, or `path` itself if an external tool wrote it."""
    committed_path = find_committed_output(spark, path)
    if committed_path is None and (
        Folder(spark, path).versions() or AtomicExport(spark, path).is_begun()
    ):
        raise FileNotFoundError(f"no write to {path} has finished")
    return committed_path or str(path)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session, whose executors share this machine, falls back to a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cornerwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return posixpath.join(
        get_shared_dir(spark), "cornerwise", f"{prefix}-{uuid.uuid4().hex}"
    )


class _Scratch(Folder):
    """A temporary directory created by this run, and therefore safe to delete."""

    in_scope: ContextVar[list["_Scratch"]] = ContextVar("scratch folders")
    behind: WeakKeyDictionary[DataFrame, "_Scratch"] = WeakKeyDictionary()

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        hidden_path = parent_dir and posixpath.join(
            parent_dir, f"_scratch-{uuid.uuid4().hex}"
        )
        super().__init__(spark, hidden_path or make_unique_path(spark, "scratch"))
        self._files.mkdirs(self._handle)
        self._files.deleteOnExit(self._handle)
        self.in_scope.get([]).append(self)

    def remove(self) -> None:
        self._files.delete(self._handle, True)
        self._files.cancelDeleteOnExit(self._handle)

    def put(self, name: str, text: str) -> None:
        with closing(self._files.create(self._handle.suffix(f"/{name}"))) as file:
            file.write(text.encode())

    def join_files(self, names: list[str]) -> Folder:
        """Concatenate the named files in this directory and return the resulting file."""
        context = self.spark.sparkContext
        output = self.child("joined")
        sources = [self._handle.suffix(f"/{name}") for name in names]
        sources = [
            source for source in sources if self._files.getFileStatus(source).getLen()
        ]
        if sources and self._files.hasPathCapability(
            self._handle, "fs.capability.paths.concat"
        ):
            java_paths = context._gateway.new_array(
                context._jvm.org.apache.hadoop.fs.Path, len(sources)
            )
            java_paths[:] = sources
            self.touch("joined")
            self._files.concat(output._handle, java_paths)
            return output
        with closing(self._files.create(output._handle)) as out_stream:
            for source in sources:
                with closing(self._files.open(source)) as in_stream:
                    context._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        in_stream, out_stream, _COPY_BUFFER_BYTES
                    )
        return output


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    return _Scratch(spark).path


def write_single_file(
    spark: SparkSession,
    path: str,
    write_parts: Callable[[str], None],
    header: str = "",
    footer: str = "",
) -> None:
    """Create the file `path` by concatenating `header`, the ordered part files from `write_parts`, and `footer`.

    Tasks sort, format and write the parts in parallel. File systems with native concat, such as HDFS,
    merge them without copying data. On all others, the parts are streamed through one small buffer.
    The file becomes visible only once it is complete.
    """
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} exists already")
    with scratch_scope():
        parts_dir = _Scratch(spark, posixpath.dirname(target.path) or ".")
        write_parts(parts_dir.path)
        parts_dir.put("head", header)
        parts_dir.put("tail", footer)
        parts_dir.join_files(
            ["head", *sorted(parts_dir.names("part-*"), key=len), "tail"]
        ).move_to(target)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables this thread creates in the block, so they do not accumulate in streaming jobs."""
    scratch_dirs = []
    token = _Scratch.in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _Scratch.in_scope.reset(token)
        for scratch in scratch_dirs:
            scratch.remove()


def materialize(
    df: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table in the shared directory and read it back.

    The result is computed once, survives executor loss, has no lineage, and supports column pruning.
    The scratch table is deleted by `release`, or otherwise when the enclosing `scratch_scope` or the
    application exits.
    """
    spark = df.sparkSession
    scratch = _Scratch(spark)
    df.write.parquet(scratch.path, "append", list(partition_by) or None, compression)
    materialized_df = spark.read.schema(df.schema).parquet(scratch.path)
    _Scratch.behind[materialized_df] = scratch
    return materialized_df


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and also return the number of rows matching `condition`, counted during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def materialize_result(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by `compute_fn` and delete its intermediate scratch tables."""
    outer_scope = _Scratch.in_scope.get([])
    with scratch_scope():
        result = materialize(compute_fn())
        outer_scope.append(_Scratch.in_scope.get().pop())
    return result


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory. Unlike `materialize`, this preserves partitioning and order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in materialized_dfs:
        _Scratch.behind.pop(df).remove()
