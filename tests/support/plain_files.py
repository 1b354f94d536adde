"""Slow single-machine reference reader for saved runs, built on the standard library's JSON and CSV parsers."""

import csv
import io
import json
from collections import defaultdict

import numpy as np

from cornerwise.ml.stages import MATCHUP_FEATURES
from cornerwise.operators.saved_runs import SAVED_BOUT_SCHEMA
from cornerwise.schemas import (
    LABEL,
    MATCHUP_SCHEMA,
    NON_FEATURE_COLUMNS,
    PROFILE_SCHEMA,
    STANCES,
)
from cornerwise.sources.csv_tables import MISSING_TOKENS
from cornerwise.sources.run_files import (
    BOUT_FILE,
    BOUT_URLS_FILE,
    FIGHTER_URLS_FILE,
    MATCHUP_FILE,
    PROFILE_FILE,
)
from tests.support.tables import read_rows


def _cast_saved_value(value, data_type: str):
    if data_type == "string":
        return value if isinstance(value, str) and value else None
    if type(value) not in (int, float) or value != value:
        return None
    if data_type == "int":
        return int(value) if value % 1 == 0 and abs(value) < 2**31 else None
    return float(value)


def _is_convertible(text: str, convert) -> bool:
    try:
        convert(text)
    except ValueError:
        return False
    return True


class ReferenceRun:
    """The files of one saved run, with reference parsers for their contents."""

    def __init__(self):
        self.texts: dict[str, str] = {}
        self.times = {}

    def lines(self, name: str) -> list[str] | None:
        return (
            list(map(str.strip, io.StringIO(self.texts[name], newline=None)))
            if name in self.texts
            else None
        )

    def objects(self, name: str) -> list[dict] | None:
        text = self.texts.get(name, "")
        parsed = json.loads(text) if _is_convertible(text, json.loads) else None
        return (
            parsed
            if isinstance(parsed, list)
            and all(isinstance(item, dict) for item in parsed)
            else None
        )

    def profiles(self) -> list[dict]:
        records = self.objects(PROFILE_FILE) or []
        return [
            {
                name: _cast_saved_value(record.get(name), data_type)
                for name, data_type in PROFILE_SCHEMA.items()
            }
            for record in records
        ]

    def bouts(self) -> list[dict]:
        def read_field(record: dict, name: str):
            legacy_name = (
                name
                if name.endswith("takedowns_attempted")
                else name.replace("_fight_", "_")
            )
            return _cast_saved_value(
                record.get(legacy_name, record.get(name)), SAVED_BOUT_SCHEMA[name]
            )

        return [
            {name: read_field(record, name) for name in SAVED_BOUT_SCHEMA}
            for record in self.objects(BOUT_FILE) or []
        ]

    def lengths(self) -> dict[str, int | None]:
        stages = {
            "fight_urls": self.lines(BOUT_URLS_FILE),
            "fighter_urls": self.lines(FIGHTER_URLS_FILE),
            "profiles": self.objects(PROFILE_FILE),
            "bouts": self.objects(BOUT_FILE),
        }
        return {
            stage: None if entries is None else len(entries)
            for stage, entries in stages.items()
        }

    def is_aligned(self) -> bool | None:
        lengths = list(self.lengths().values())
        return (
            None
            if None in lengths
            else lengths == [lengths[0] * multiplier for multiplier in (1, 2, 2, 1)]
        )

    def csv_table(self) -> tuple[list[str], dict[int, dict]]:
        """Return the header and the records keyed by position.

        Records with more fields than the header are dropped, and missing values become None.
        """
        text = self.texts.get(MATCHUP_FILE, "").removeprefix("\ufeff")
        header, *records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ] or [[]]
        table = {}
        for pos, record in enumerate(records):
            if len(record) <= len(header):
                fields = [
                    None if field in ("", *MISSING_TOKENS) else field
                    for field in record
                ] + [None] * len(header)
                table[pos] = {name: fields[header.index(name)] for name in header}
        return header, table

    def csv_matchups(self) -> list[dict]:
        def parse_int(text: str) -> int:
            return int(text.strip().removesuffix(".0"))

        converters = {
            name: {"string": str, "double": float, "int": parse_int}[data_type]
            for name, data_type in MATCHUP_SCHEMA.items()
        }
        return [
            {"pos": pos}
            | {
                name: record.get(name) and convert(record[name])
                for name, convert in converters.items()
            }
            for pos, record in self.csv_table()[1].items()
            if all(
                _is_convertible(record[name], convert)
                for name, convert in converters.items()
                if record.get(name)
            )
        ]

    def csv_types(self) -> list[tuple]:
        header, table = self.csv_table()
        column_types = []
        for name in dict.fromkeys(header):
            values = [record[name] for record in table.values() if record[name]]
            if (
                values
                and len(values) == len(table)
                and all(_is_convertible(value, int) for value in values)
            ):
                data_type = "integer"
            else:
                data_type = (
                    "float"
                    if all(_is_convertible(value, float) for value in values)
                    else "string"
                )
            column_types.append(
                (
                    name,
                    header.index(name),
                    len(values),
                    len(table) - len(values),
                    data_type,
                )
            )
        return column_types

    def csv_features(self) -> list[tuple]:
        """Return `(pos, column_name, feature, value, label)` tuples for the records won by Red or Blue."""
        header, table = self.csv_table()
        if not (table and {"winner", *STANCES} <= set(header)):
            return []
        columns, scaled = {}, {}
        for name, *_, data_type in self.csv_types():
            raw_values = [
                record[name] or ("Unknown" if name in STANCES else None)
                for record in table.values()
            ]
            if data_type == "string" or name in STANCES:
                columns[name] = [text and (f"{name}_{text}", 1) for text in raw_values]
                continue
            median = np.median([float(text) for text in raw_values if text] or [0])
            imputed = np.array([float(text) if text else median for text in raw_values])
            scaled[name] = (
                (imputed - imputed.mean()) / imputed.std()
                if imputed.std() >= 1e-9
                else 0 * imputed
            )
        for name, source in MATCHUP_FEATURES.items():
            if {f"red_{source}", f"blue_{source}"} <= set(scaled):
                scaled[name] = scaled[f"red_{source}"] - scaled[f"blue_{source}"]
        columns |= {
            name: [(name, value) for value in values] for name, values in scaled.items()
        }
        return [
            (pos, name, *cell, int(record["winner"] == "Red"))
            for name in columns.keys() - {LABEL, *NON_FEATURE_COLUMNS}
            for (pos, record), cell in zip(table.items(), columns[name])
            if cell and record["winner"] in ("Red", "Blue")
        ]


def load_reference_runs(data_dir: str) -> dict[int, ReferenceRun]:
    runs = defaultdict(ReferenceRun)
    for file in read_rows(data_dir, "stage_files"):
        runs[file["run_id"]].texts[file["file_name"]] = file["content"]
        runs[file["run_id"]].times[file["file_name"]] = file["saved_at"]
    return runs
