"""Read job outputs without Spark, as a downstream consumer would."""

import csv
import json
from pathlib import Path

from cornerwise.sources.folders import SUCCESS_MARKER, CURRENT_EXPORT_DIR


def list_part_files(output_dir: Path) -> list[Path]:
    return sorted(output_dir.glob(f"{CURRENT_EXPORT_DIR}/part-*"))


def remove_success_marker(table_dir: Path) -> None:
    """Simulate an interrupted write by deleting the success marker of the latest table version."""
    max(table_dir.glob(f"v*/{SUCCESS_MARKER}")).unlink()


def read_text_lines(output_dir: Path) -> list[str]:
    return "".join(
        part_file.read_text("utf-8") for part_file in list_part_files(output_dir)
    ).split("\n")[:-1]


def read_json_objects(output_dir: Path) -> list[dict]:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    return [
        json.loads(line, parse_constant=reject_constant)
        for line in read_text_lines(output_dir)
    ]


def read_csv_records(output_dir: Path) -> list[dict]:
    records = []
    for part_file in list_part_files(output_dir):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records
