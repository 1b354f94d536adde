"""Tests for versioned outputs, merged tables and file round trips. The adversarial strings are synthetic."""

from functools import partial
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, rand

from cornerwise.operators.latest import latest
from cornerwise.session import configured, run_in_parallel
from cornerwise.sources.csv_tables import read_csv, write_csv
from cornerwise.sources.folders import (
    Folder,
    materialize,
    materialize_result,
    release,
    scratch_scope,
    get_shared_dir,
)
from cornerwise.sources.json_records import read_json, write_json
from cornerwise.sources.merged import NUM_BUCKETS, MergedTable, UpsertTable
from cornerwise.sources.tables import read_table, write_table
from cornerwise.sources.url_lists import read_url_list, write_url_list
from tests.support.compare import assert_rows
from tests.support.executions import recorded, total
from tests.support.outputs import (
    read_csv_records,
    read_json_objects,
    list_part_files,
    read_text_lines,
    remove_success_marker,
)
from tests.support.tables import make_df

VALUE_SCHEMA = {"text": "string", "id": "bigint", "number": "double", "last": "string"}
SPECIAL_CHARS = ['"', ",", "\n", "\r", "\\", " ", "#", "'", "a"]
TEXTS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in product(SPECIAL_CHARS, repeat=size)
]
TEXTS += ["Ж\U0001f94a\t", "x" * 70_000, "\0", "a\0,b", "\ufeffa", "a\u2028\x85b"]
NUMBERS = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, -3.0, None]
ADVERSARIAL_ROWS = [
    (text, 2**62 + i, NUMBERS[i % len(NUMBERS)], text) for i, text in enumerate(TEXTS)
]

VERSIONED_SCHEMA = {"key": "string", "version": "int"}


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(raise_error("the write was stopped").isNull() | (rand() > 2))


def test_csv_round_trip_preserves_strings_and_precision(spark, tmp_path):
    write_csv(make_df(spark, VALUE_SCHEMA, ADVERSARIAL_ROWS), tmp_path)
    assert_rows(read_csv(spark, tmp_path, VALUE_SCHEMA), ADVERSARIAL_ROWS)
    assert sorted(
        (record["text"], record["last"]) for record in read_csv_records(tmp_path)
    ) == sorted(zip(TEXTS, TEXTS))


def test_csv_normalizes_missing_values(spark, tmp_path):
    write_csv(
        make_df(
            spark,
            VALUE_SCHEMA,
            [("", 1, float("nan"), "N/A"), (None, 2, float("-inf"), "na")],
        ),
        tmp_path,
    )
    assert {
        record["id"]: record["number"] + record["text"]
        for record in read_csv_records(tmp_path)
    }["1"] == ""
    assert_rows(
        read_csv(spark, tmp_path, VALUE_SCHEMA),
        [(None, 1, None, None), (None, 2, float("-inf"), "na")],
    )


def test_external_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b"extra,number,id\r\nx,None,3.0\r\n")
    assert_rows(
        read_csv(spark, tmp_path / "plain.csv", VALUE_SCHEMA),
        [{"id": 3, "number": None}],
    )


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("id\n3.5\n")
    with pytest.raises(PySparkException, match="3.5"):
        read_csv(spark, tmp_path, VALUE_SCHEMA).collect()


def test_json_round_trip_preserves_strings_and_keys(spark, tmp_path):
    write_json(
        make_df(spark, VALUE_SCHEMA, [*ADVERSARIAL_ROWS, ("", 1, float("nan"), None)]),
        tmp_path,
    )
    assert_rows(
        read_json(spark, tmp_path, VALUE_SCHEMA),
        [*ADVERSARIAL_ROWS, ("", 1, None, None)],
    )
    assert {tuple(record) for record in read_json_objects(tmp_path)} == {
        tuple(VALUE_SCHEMA)
    }


def test_url_list_preserves_order_across_files_and_splits(spark, tmp_path, as_if_large):
    urls = [f"u{i * 7919 % 1000}" for i in range(3_000)]
    write_url_list(
        make_df(
            spark, {"pos": "int", "url": "string"}, reversed(list(enumerate(urls)))
        ),
        ["pos"],
        tmp_path,
    )
    assert len(list_part_files(tmp_path)) > 1
    assert read_text_lines(tmp_path) == urls
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_rows(read_url_list(spark, tmp_path), enumerate(urls))


def test_write_url_list_overwrites_with_one_line_per_row(spark, tmp_path):
    for urls in (["old"] * 9, [None, " a\r\nb ", "", None]):
        write_url_list(
            make_df(spark, {"pos": "int", "url": "string"}, enumerate(urls)),
            ["pos"],
            tmp_path,
        )
    assert_rows(read_url_list(spark, tmp_path), enumerate(["", "ab", "", ""]))


def test_failed_write_preserves_previous_table(spark, tmp_path):
    write_table(spark.range(2), tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        write_table(make_failing_df(spark.range(5)), tmp_path)
    assert read_table(spark, tmp_path).count() == 2
    write_table(spark.range(3), tmp_path)
    assert read_table(spark, tmp_path).count() == 3


def test_uncommitted_table_is_not_read(spark, tmp_path):
    write_table(spark.range(2), tmp_path)
    remove_success_marker(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path)


def test_write_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    write_csv(spark.range(2), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_standard_readers_see_only_latest_export(spark, tmp_path):
    for num_rows in (5, 3):
        df = spark.range(num_rows).selectExpr("id", "string(id) AS url")
        write_csv(df, tmp_path / "csv")
        write_json(df, tmp_path / "json")
        write_url_list(df, ["id"], tmp_path / "text")
    for file_format in ("csv", "json", "text"):
        assert (
            spark.read.load(
                str(tmp_path / file_format), file_format, header=True
            ).count()
            == 3
        )


def test_interrupted_export_causes_no_data_loss(spark, tmp_path, monkeypatch):
    (tmp_path / "part-00000-foreign.txt").write_text("mine")
    write_csv(spark.range(2), tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        write_csv(make_failing_df(spark.range(5)), tmp_path)
    assert read_csv(spark, tmp_path, VALUE_SCHEMA).count() == 2

    def fail_after_first_move(*args) -> None:
        monkeypatch.undo()
        Folder.move_to(*args)
        raise OSError("the application was lost")

    monkeypatch.setattr(Folder, "move_to", fail_after_first_move)
    with pytest.raises(OSError, match="was lost"):
        write_csv(spark.range(9), tmp_path)
    paths_before_read = set(tmp_path.rglob("*"))
    assert read_csv(spark, tmp_path, VALUE_SCHEMA).count() == 9
    assert set(tmp_path.rglob("*")) == paths_before_read
    write_csv(spark.range(4), tmp_path)
    assert (
        read_csv(spark, tmp_path, VALUE_SCHEMA).count()
        == len(read_csv_records(tmp_path))
        == 4
    )
    assert (tmp_path / "part-00000-foreign.txt").read_text() == "mine"


def test_uncommitted_first_export_is_not_read(spark, tmp_path):
    write_csv(spark.range(5), tmp_path)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        read_csv(spark, tmp_path, VALUE_SCHEMA)
    write_csv(spark.range(3), tmp_path)
    assert len(read_csv_records(tmp_path)) == 3


def test_export_overwrite_takes_two_renames_regardless_of_file_count(
    spark, tmp_path, monkeypatch
):
    moves, original_move_to = [], Folder.move_to
    monkeypatch.setattr(
        Folder, "move_to", lambda *folders: moves.append(original_move_to(*folders))
    )
    for expected_moves in (0, 2):
        write_json(spark.range(40, numPartitions=40), tmp_path)
        assert len(list_part_files(tmp_path)) == 40 and len(moves) == expected_moves


def test_materialized_result_outlives_intermediate_scratch_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            run_in_parallel(spark, [lambda: materialize(spark.range(3))])
        )
        return intermediate_dfs[0].filter("id > 0")

    result_df = materialize_result(compute)
    assert result_df.count() == 2
    release(result_df)
    assert not any(
        Path(path.removeprefix("file:")).exists()
        for df in (*intermediate_dfs, result_df)
        for path in df.inputFiles()
    )


def test_scratch_tables_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(2)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
    assert not any(Path(path.removeprefix("file:")).exists() for path in scoped_files)
    assert outer_df.count() == 2


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_merged_table_is_consistent_after_failures_and_copy(spark, tmp_path):
    deduplicate = partial(latest, keys=["key"], order=["version"])
    table = MergedTable(
        spark, tmp_path / "table", VERSIONED_SCHEMA, ["key"], deduplicate
    )
    expected = {}
    for batch in (
        [("a", 2), ("a", 1)],
        [("b", 1)],
        [("a", 0), ("c", 1)],
        [],
        [("b", 5)],
        *[[("c", 3)]] * 3,
    ):
        with pytest.raises(PySparkException, match="stopped"):
            table.merge(make_failing_df(make_df(spark, VERSIONED_SCHEMA, [("a", 99)])))
        assert_rows(table.read(), expected.items())
        table.merge(make_df(spark, VERSIONED_SCHEMA, batch))
        expected = dict(sorted([*expected.items(), *batch]))
    assert_rows(table.read(), expected.items())
    assert_rows(
        deduplicate(
            spark.read.parquet(str(tmp_path / "table")).select(*VERSIONED_SCHEMA)
        ),
        expected.items(),
    )

    table.copy_to(tmp_path / "copy")
    table_copy = MergedTable(
        spark, tmp_path / "copy", VERSIONED_SCHEMA, ["key"], deduplicate
    )
    assert table_copy.unreduced().count() == len(expected) + 1
    table_copy.merge(make_df(spark, VERSIONED_SCHEMA, [("d", 1)]))
    assert_rows(table_copy.read(), [*expected.items(), ("d", 1)])


def test_merge_interrupted_during_commit_is_ignored(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, VERSIONED_SCHEMA, ["key"])
    for rows in ([("a", 1)], [("a", 2), ("b", 2)]):
        table.merge(make_df(spark, VERSIONED_SCHEMA, rows))
    next(tmp_path.glob("*/batch=1/_SUCCESS")).unlink()
    assert_rows(table.read(), [("a", 1)])
    table.merge(make_df(spark, VERSIONED_SCHEMA, [("c", 3)]))
    assert_rows(table.read(), [("a", 1), ("c", 3)])


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, VERSIONED_SCHEMA, ["key"])
    for batch_id, rows in [
        (0, [("a", 9), ("b", 9)]),
        (1, [("a", 1), ("c", 1)]),
        (1, [("a", 2)]),
    ]:
        table.merge(make_df(spark, VERSIONED_SCHEMA, rows), batch_id)
    assert_rows(table.read(), [("a", 2), ("b", 9)])
    assert_rows(
        table.read(only=make_df(spark, VERSIONED_SCHEMA, [("a", 0)]), before=1),
        [("a", 9)],
    )
    with pytest.raises(ValueError, match="already holds batch 1"):
        table.merge(make_df(spark, VERSIONED_SCHEMA, []), 0)


def test_key_lookup_reads_one_bucket_per_batch(spark, tmp_path):
    table = MergedTable(
        spark,
        tmp_path,
        VERSIONED_SCHEMA,
        ["key"],
        partial(latest, keys=["key"], order=["version"]),
    )
    for version, num_rows in enumerate((800, 200)):
        table.merge(
            make_df(
                spark, VERSIONED_SCHEMA, [(f"k{i}", version) for i in range(num_rows)]
            )
        )
    assert (
        len(table.read().inputFiles())
        == 2 * NUM_BUCKETS
        == len(list(tmp_path.rglob("*.parquet")))
    )
    assert_rows(table.read(), [(f"k{i}", int(i < 200)) for i in range(800)])
    with recorded(spark, "Scan parquet") as scans:
        assert_rows(
            table.read(only=make_df(spark, VERSIONED_SCHEMA, [("k7", None)])),
            [("k7", 1)],
        )
    assert total(scans, "number of files read") == 2
