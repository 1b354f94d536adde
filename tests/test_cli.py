"""End-to-end tests that feed the output of each CLI subcommand into the next."""

from cornerwise.cli import main
from cornerwise.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.outputs import read_csv_records, read_text_lines
from tests.support.tables import read_rows


def test_build_prepare_train_and_score(spark, small_dir, tmp_path, capsys):
    matchups_path, preparation_path, model_path = (
        f"{tmp_path}/{name}" for name in ("matchups_csv", "preparation", "model")
    )
    main(
        [
            "build",
            f"{small_dir}/page_fetches.parquet",
            str(tmp_path),
            "--as-of",
            "2025-02-28",
        ]
    )
    main(["prepare", matchups_path, str(tmp_path), "--pre-fight"])
    main(["train", f"{tmp_path}/training_table", str(tmp_path), "--trees", "2"])
    main(
        [
            "score",
            matchups_path,
            f"{tmp_path}/predictions",
            "--model",
            preparation_path,
            "--model",
            model_path,
        ]
    )

    assert "weighted avg" in capsys.readouterr().out
    assert "finish_round" not in read_csv_records(tmp_path / "training_table")[0]
    assert (
        len(read_csv_records(tmp_path / "predictions"))
        == len(read_csv_records(tmp_path / "matchups_csv"))
        > 0
    )


def test_build_and_follow_read_pages_from_crawl_store(spark, small_dir, tmp_path):
    fetches_path = f"{small_dir}/page_fetches.parquet"
    main(["deliver", fetches_path, f"{tmp_path}/pages"])
    main(["build", fetches_path, f"{tmp_path}/build", "--pages", f"{tmp_path}/pages"])
    assert read_csv_records(tmp_path / "build/matchups_csv")

    main(["follow", f"{tmp_path}/pages", f"{tmp_path}/followed"])
    for table in ("matchups", "rejects"):
        expected = collect_rows(read_table(spark, tmp_path / "build" / table))
        assert_rows(read_table(spark, tmp_path / "followed" / table), expected)
    assert read_text_lines(tmp_path / "followed/due_urls")


def test_resume_consolidate_and_finish(spark, data_dir, tmp_path):
    for file in read_rows(data_dir, "stage_files"):
        run_dir = tmp_path / "runs" / str(file["run_id"])
        run_dir.mkdir(parents=True, exist_ok=True)
        (run_dir / file["file_name"]).write_bytes(file["content"].encode())
    main(["resume", f"{tmp_path}/runs", str(tmp_path)])
    assert read_csv_records(tmp_path / "from_records/matchups_csv")

    main(["consolidate", f"{tmp_path}/runs", f"{tmp_path}/one"])
    main(["finish", f"{tmp_path}/one/runs/merged", f"{tmp_path}/again"])
    assert (
        len(read_csv_records(tmp_path / "again/matchups_csv"))
        == len(read_csv_records(tmp_path / "one/matchups_csv"))
        > 0
    )


def test_build_fit_and_explain_with_single_csv_file(spark, small_dir, tmp_path):
    main(
        [
            "build",
            f"{small_dir}/page_fetches.parquet",
            str(tmp_path),
            "--update",
            "--csv-file",
            f"{tmp_path}/all.csv",
        ]
    )
    main(["fit", f"{tmp_path}/all.csv", str(tmp_path), "--trees", "1"])
    main(
        ["explain", f"{tmp_path}/prepare/training_table", str(tmp_path), "--trees", "1"]
    )
    assert read_table(spark, tmp_path / "explanations").count() == len(
        read_csv_records(tmp_path / "prepare/label_lookup")
    )
