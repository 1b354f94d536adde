"""The saved stages of a job, which let a stopped run go on where it left off."""

from collections.abc import Callable
from concurrent.futures import Future
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from cornerwise.session import run_in_parallel
from cornerwise.sources.folders import (
    Folder,
    find_committed_output,
    materialize_with_count,
)
from cornerwise.sources.tables import read_table, write_table

# Where a version of a keyed table lists its inputs, out of the sight of the table's readers.
_PROCESSED_INPUTS_PATH = "_covered/inputs"


def synchronized_cached_property(method: Callable) -> property:
    """A cached property for stages that run side by side: one computes, all share its result or error."""

    def value(job):
        claim = Future()
        outcome = vars(job).setdefault(method.__name__, claim)
        if outcome is claim:
            try:
                outcome.set_result(method(job))
            except BaseException as error:
                outcome.set_exception(error)
        return outcome.result()

    return property(value, doc=method.__doc__)


class StageCache:
    """Named outputs in one folder. A complete one is reused as it is, even if its input has changed.

    A half-written one counts as absent. With `update`, nothing stale is reused: a `keyed_table` builds just
    the keys that it has not covered, and any other stage is made anew. `outcomes` tells for each stage that
    was asked for whether it was `reused`, `extended` or `built`.
    """

    def __init__(self, spark: SparkSession, folder: str, update: bool = False):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._update = update
        self.outcomes: dict[str, str] = {}

    def path(self, name: str) -> str:
        return join(self._folder.path, name)

    def are_complete(self, *names: str) -> bool:
        """Whether each of the named outputs has been written to its end."""
        return all(
            find_committed_output(self._spark, self.path(name)) for name in names
        )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's Parquet table; `build` is called only if it has to be made."""
        if self._reuses(name):
            return read_table(self._spark, self.path(name))
        return write_table(build(), self.path(name))

    def export(self, name: str, write: Callable[[str], None]) -> None:
        """Call `write` with the stage's path, unless an earlier run has finished doing so."""
        if not self._reuses(name):
            write(self.path(name))

    def keyed_table(
        self,
        name: str,
        inputs: Callable[[], DataFrame],
        build: Callable[[DataFrame | None], DataFrame],
    ) -> DataFrame:
        """A table that is made key by key, and is saved together with the inputs that it covers.

        `inputs` gives a row per key. Its first column is the key, which the table has too, and the others
        tell the version of that key's input. `build` makes the rows of some of these inputs, or of all if
        given None. An input that gave no row is covered like any other, a new version replaces all rows
        of its key, and a key that is no longer among the inputs keeps its rows.
        """
        if self._reuses(name):
            return read_table(self._spark, self.path(name))
        wanted = inputs()
        uncovered = self.uncovered(name, wanted)
        if uncovered is None:
            return self._save(name, build(None), wanted)
        saved = read_table(self._spark, self.path(name))
        key = wanted.columns[0]
        uncovered, size = materialize_with_count(uncovered)
        self.outcomes[name] = "extended" if size else "reused"
        if not size:
            return saved
        rows, covered = (
            old.join(uncovered, key, "left_anti")
            for old in (saved, self._covered(name))
        )
        return self._save(
            name, build(uncovered).unionByName(rows), uncovered.unionByName(covered)
        )

    def uncovered(self, name: str, inputs: DataFrame) -> DataFrame | None:
        """The inputs that a `keyed_table` has yet to build, or None if it has covered none so far."""
        covered = self._covered(name)
        return (
            None
            if covered is None
            else inputs.join(covered, inputs.columns, "left_anti")
        )

    def _covered(self, name: str) -> DataFrame | None:
        saved = self._folder.child(name).current()
        if (
            saved
            and Folder(self._spark, saved).child(_PROCESSED_INPUTS_PATH).is_complete()
        ):
            return self._spark.read.parquet(join(saved, _PROCESSED_INPUTS_PATH))
        return None

    def _save(self, name: str, rows: DataFrame, covered: DataFrame) -> DataFrame:
        def write_both(version: str) -> None:
            # The version must not count as complete before both are.
            unmarked = rows.write.mode("append").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writes = [
                lambda: unmarked.parquet(version),
                lambda: covered.write.parquet(join(version, _PROCESSED_INPUTS_PATH)),
            ]
            run_in_parallel(self._spark, writes)

        return self._spark.read.schema(rows.schema).parquet(
            self._folder.child(name).publish(write_both)
        )

    def _reuses(self, name: str) -> bool:
        reuses = not self._update and self.are_complete(name)
        self.outcomes[name] = "reused" if reuses else "built"
        return reuses
