"""Tests for parallel reads and writes of single files. The adversarial inputs are synthetic."""

import csv
import io
import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from cornerwise.session import configured
from cornerwise.sources import split_records
from cornerwise.sources.csv_tables import read_csv, write_csv, write_csv_file
from cornerwise.sources.folders import Folder
from cornerwise.sources.json_records import split_arrays, write_json_array
from cornerwise.sources.url_lists import write_url_file
from tests.support.compare import assert_rows, collect_rows
from tests.support.executions import recorded, total
from tests.support.tables import make_df, block_size_settings
from tests.test_storage import ADVERSARIAL_ROWS, TEXTS, VALUE_SCHEMA

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
TRANSITIONS = st.tuples(
    st.booleans(), st.integers(-3, 3), st.booleans(), st.integers(-3, 3)
)


@settings(deadline=None)
@given(st.lists(TRANSITIONS, min_size=1), st.booleans())
def test_accumulated_states_match_sequential_scan(transitions, quoted):
    expected = [(quoted, 7)]
    for transition in transitions:
        was_quoted, depth = expected[-1]
        expected.append(
            (transition[2 * was_quoted], depth + transition[2 * was_quoted + 1])
        )
    table = pa.table(
        [*map(list, zip(*transitions))], ["quoted_0", "step_0", "quoted_1", "step_1"]
    )
    assert list(zip(*split_records._accumulate_states(table, quoted, 7))) == expected


def test_parallel_csv_round_trip_preserves_values_and_order(
    spark, tmp_path, as_if_large
):
    path = tmp_path / "one.csv"
    indexed_rows = [(pos, *row) for pos, row in enumerate(ADVERSARIAL_ROWS)]
    write_csv_file(
        make_df(spark, {"place": "bigint"} | VALUE_SCHEMA, reversed(indexed_rows)),
        ["place"],
        path,
    )
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["one.csv"]
    with path.open(encoding="utf-8", newline="") as csv_file:
        assert [record["last"] for record in csv.DictReader(csv_file)] == TEXTS
    with configured(spark, block_size_settings(9_000) | SMALL_BATCH_SETTINGS):
        split_df = read_csv(spark, path, VALUE_SCHEMA, position="place")
    assert_rows(split_df, indexed_rows)
    assert_rows(read_csv(spark, path, VALUE_SCHEMA), ADVERSARIAL_ROWS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_handles_stray_quotes_blank_lines_and_fields_spanning_blocks(
    spark, tmp_path, line_end
):
    rng = random.Random(4)
    csv_like_field = '"' + "1,two,three\n" * 900 + '"'
    fields = [
        "plain",
        "5' 11\"",
        '"a,""b"""',
        '"\n"',
        '"x\n\n  \n""\n,y"',
        "",
        'odd"quote"s"',
        "Ж",
    ]
    lines = [
        ",".join([str(n), *rng.choices(fields, k=2)]) + line_end * rng.choice([1, 1, 3])
        for n in range(900)
    ]
    lines.insert(450, f"-1,{csv_like_field},z{line_end}")
    text = f"{line_end}id,text,last{line_end}{''.join(lines)}9,a,b"
    (tmp_path / "one.csv").write_bytes(b"\xef\xbb\xbf" + text.encode())
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    with configured(spark, block_size_settings(2_500) | SMALL_BATCH_SETTINGS):
        actual_df = read_csv(spark, tmp_path / "one.csv", VALUE_SCHEMA, position="pos")
    assert_rows(
        actual_df,
        [
            (pos, int(n), text or None, last or None)
            for pos, (n, text, last) in enumerate(records)
        ],
    )


def test_large_csv_is_read_in_parallel_without_shuffling_rows(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "id,text\n" + "".join(f'{n},"two\nlines"\n' for n in range(20_000))
    )
    with configured(spark, block_size_settings(30_000)), recorded(
        spark, "Exchange", "Scan text"
    ) as plan_nodes:
        actual = collect_rows(
            read_csv(spark, tmp_path / "one.csv", VALUE_SCHEMA).withColumn(
                "task", spark_partition_id()
            )
        )
    assert sorted((row["id"], row["text"]) for row in actual) == [
        (n, "two\nlines") for n in range(20_000)
    ]
    assert (
        len({row["task"] for row in actual}) > 4
        and 0 < total(plan_nodes, "shuffle records written") < 200
    )
    assert sum(node.name == "Scan text" for node in plan_nodes) == 2


def test_exported_directory_is_scanned_once_with_one_task_per_file(spark, tmp_path):
    rows = [*ADVERSARIAL_ROWS, *ADVERSARIAL_ROWS[:3], (None, None, None, None)]
    write_csv(make_df(spark, VALUE_SCHEMA, rows).repartition(3), tmp_path)
    scans = ("Scan csv", "Scan text", "Scan parquet", "Scan binaryFile")
    with configured(spark, block_size_settings(2_500)), recorded(
        spark, *scans
    ) as plan_nodes:
        actual = collect_rows(
            read_csv(spark, tmp_path, VALUE_SCHEMA).withColumn(
                "task", spark_partition_id()
            )
        )
    assert Counter(
        tuple(row[name] for name in VALUE_SCHEMA) for row in actual
    ) == Counter(rows)
    assert len({row["task"] for row in actual}) == 3
    assert [node.name for node in plan_nodes] == ["Scan csv"] and total(
        plan_nodes, "number of output rows"
    ) == len(rows)


@pytest.mark.parametrize(
    "settings", [{}, block_size_settings(20)], ids=["whole", "split"]
)
def test_schema_inference_ignores_missing_values(spark, tmp_path, settings):
    (tmp_path / "one.csv").write_text(
        'id,odds,flag,city,none\n1,2.5,True,7,\n2,,N/A,Rome,""\n3,N/A,,,null\n'
    )
    with configured(spark, settings):
        actual_df = read_csv(spark, tmp_path / "one.csv", VALUE_SCHEMA, further=True)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert_rows(
        actual_df,
        [
            (1, 2.5, True, "7", None),
            (2, None, None, "Rome", None),
            (3, None, None, None, None),
        ],
    )


def test_read_csv_numbers_rows_across_files_and_requires_matching_headers(
    spark, tmp_path
):
    for name, text in {
        "part-9.csv": "id\n1\n2\n\n",
        "part-10.csv": "id\n",
        "part-11.csv": "id\n3",
    }.items():
        (tmp_path / name).write_text(text)
    assert_rows(
        read_csv(spark, tmp_path, VALUE_SCHEMA, position="pos"),
        [(0, 1), (1, 2), (2, 3)],
    )
    (tmp_path / "part-12.csv").write_text("number\n4\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, tmp_path, VALUE_SCHEMA, position="pos")


def test_read_csv_rejects_headers_that_only_share_a_prefix(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n" + "1\n" * 50)
    (tmp_path / "b.csv").write_text("id,text\n2,lost\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, tmp_path, VALUE_SCHEMA, position="pos")


def test_split_arrays_accepts_any_formatting_and_rejects_malformed_files(
    spark, tmp_path
):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices('{}[]",\\ \nЖ', k=rng.randint(0, 9))) for _ in range(300)
    ] + ["},{" * 3_000]
    objects = [
        {"name": text, text: [{"inner": {}}, [text]]}
        for text in rng.sample(texts, len(texts))
    ]
    valid_files = {
        "indented": json.dumps(objects, indent=4),
        "one_line": json.dumps(objects, ensure_ascii=False) + "\n",
    }
    valid_json = valid_files["one_line"]
    malformed_files = {
        "cut": valid_json[:-900],
        "stray": valid_json.replace("[{", '[{"', 1),
        "late": valid_json[:-2] + ', {"a": 01}]',
    }
    for name, text in (valid_files | malformed_files).items():
        (tmp_path / name).write_text(text)
    with configured(spark, block_size_settings(8_000) | SMALL_BATCH_SETTINGS):
        split_df = split_arrays(spark, str(tmp_path))
    actual = {name: [] for name in valid_files | malformed_files}
    for row in collect_rows(split_df.orderBy("pos")):
        actual[row["file"].rsplit("/")[-1]].append(
            (row["pos"], row["content"] and json.loads(row["content"]))
        )
    elements = list(enumerate([*([obj] for obj in objects), []]))
    assert actual == dict.fromkeys(valid_files, elements) | dict.fromkeys(
        malformed_files, [(0, None)]
    )


def test_write_json_array_matches_json_dumps(spark, tmp_path, as_if_large):
    records = [
        {"text": text, "id": n, "number": [0.25, None, float("-inf")][n % 3]}
        for n, text in enumerate(TEXTS)
    ]
    schema = {"text": "string", "id": "bigint", "number": "double"}
    write_json_array(
        make_df(spark, schema, reversed(records)).withColumn("pos", col("id")),
        ["pos"],
        tmp_path / "one",
    )
    assert (tmp_path / "one").read_bytes().decode() == json.dumps(
        records, indent=4, ensure_ascii=False
    ) + "\n"


def test_single_file_write_uses_native_concat_when_supported(
    spark, tmp_path, monkeypatch, as_if_large
):
    def init_without_checksums(folder: Folder, *args) -> None:
        original_init(folder, *args)
        folder._files = folder._files.getRawFileSystem()

    original_init = Folder.__init__
    monkeypatch.setattr(Folder, "__init__", init_without_checksums)
    monkeypatch.delattr("cornerwise.sources.folders._COPY_BUFFER_BYTES")
    write_url_file(
        spark.range(500).selectExpr("-id AS pos", "string(id) AS url"),
        ["pos"],
        tmp_path / "one",
    )
    assert (tmp_path / "one").read_text().split() == [
        str(n) for n in reversed(range(500))
    ]


def test_single_file_write_is_atomic_and_never_overwrites(spark, tmp_path):
    failing_df = spark.range(9).selectExpr(
        "id", "IF(id < 8, 'a', raise_error('stopped')) AS url"
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_url_file(failing_df, ["id"], tmp_path / "one")
    assert not (tmp_path / "one").exists()
    (tmp_path / "one").write_text("mine")
    with pytest.raises(FileExistsError):
        write_url_file(failing_df.limit(1), ["id"], tmp_path / "one")
    assert (tmp_path / "one").read_text() == "mine"
