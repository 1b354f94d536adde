"""Read and write CSV directories and single files, the format jobs use to exchange tables with other jobs and tools."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length

from cornerwise.functions.missing import normalize_nulls
from cornerwise.functions.text import DECIMAL_PATTERN
from cornerwise.schemas import Columns, to_ddl, quoted
from cornerwise.sources.folders import (
    AtomicExport,
    materialize,
    resolve_read_path,
    write_single_file,
)
from cornerwise.sources.split_records import (
    RecordSyntax,
    split_records,
    get_whole_file_bytes,
)

# Null markers written by spreadsheets and DataFrame libraries, in addition to the empty field.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Keep files small: multiline CSV is not splittable, so other tools read each file in a single task.
RECORDS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": True, "enforceSchema": False}

# A quote is only special at the start of a field. Elsewhere, as in 5' 11", it is a literal character.
# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_ENDS_IN_QUOTES = rf'\A(?:[^"]++|(?<=[^,])"|"{_QUOTED_TEXT}")*+"'
CSV_RECORD_SYNTAX = RecordSyntax(
    separator="\n",
    effect=lambda line: (
        f"""contains({line}, '"') AND {line} RLIKE r'{_ENDS_IN_QUOTES}'""",
        "0",
    ),
    is_blank=lambda line: rf"btrim({line}, ' \t\r') = '' AND {line} RLIKE r'\A[ \t]*+\r?\z'",
)

# Type inference: an undeclared column is a string unless all its non-null values match one of these patterns.
_TYPE_PATTERNS = {
    "double": rf"\A *{DECIMAL_PATTERN} *\z",
    "boolean": r"\A(?i:true|false)\z",
}


def null_if_missing(text: str) -> str:
    """Return SQL that converts empty strings and `MISSING_TOKENS` to null."""
    tokens = ", ".join(f"'{token}'" for token in ("", *MISSING_TOKENS))
    return f"IF({text} IN ({tokens}), NULL, {text})"


def split_fields(record: str) -> str:
    """Return SQL that splits a record into an array of fields. Unlike `from_csv`, it keeps all characters, even NUL."""
    body, suffix = (
        f"regexp_extract(field, r'(?s)\"({_QUOTED_TEXT})\"?(.*)', {group})"
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), concat(replace({body}, '""', '"'), {suffix}), field)"""
    quote_aware = f"transform(regexp_extract_all(concat(',', {record}), r',({FIELD_PATTERN})'), field -> {unquoted})"
    return f"""IF(contains({record}, '"'), {quote_aware}, split({record}, ','))"""


def write_csv(table: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header, replacing any previous output. Null and NaN are written as empty fields."""
    writer = normalize_nulls(table, empty_texts=False).write
    writer = writer.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    AtomicExport(table.sparkSession, path).publish(writer.csv)


def write_csv_file(table: DataFrame, order: Sequence[str], path: str) -> None:
    """Write a single new file in the `write_csv` format, sorted by the `order` columns, which are dropped."""
    sorted_df = normalize_nulls(table.orderBy(*order).drop(*order), empty_texts=False)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(sorted_df.columns)
    writer = sorted_df.write.mode("append").options(
        **_CSV_OPTIONS | {"header": False}, emptyValue=""
    )
    write_single_file(table.sparkSession, path, writer.csv, header.getvalue())


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of a directory of files that share a header."""
    return (
        spark.read.options(**_READ_OPTIONS).csv(resolve_read_path(spark, path)).columns
    )


def _trim_record(text: str) -> str:
    """Return SQL that strips a record's line terminator and leading blank lines, yielding null if nothing remains."""
    stripped = rf"string(substr(binary({text}), 1, octet_length({text}) - IF(endswith({text}, '\r\n'), 2, 1)))"
    null_if_blank = (
        rf"nullif(regexp_replace({stripped}, r'\A(?:[ \t]*+(?:\r?\n|\z))++', ''), '')"
    )
    return f"IF(ascii({text}) > ascii(' '), {stripped}, {null_if_blank})"


def _read_large_csv(
    spark: SparkSession, source: str, header: list[str], position: str | None
) -> DataFrame:
    """Read CSV files as string columns, splitting each file across tasks. `position` names an optional row index.

    Each record is materialized as one string and parsed on read, which is much cheaper than storing each field.
    """
    records = split_records(spark, source, CSV_RECORD_SYNTAX, _trim_record).dropna()
    fields = split_fields("record")
    file_aggs = F.max("pos").alias("size"), expr(
        f"max(IF(pos = 0, xxhash64({fields}), NULL)) AS header"
    )
    file_stats = materialize(records.groupBy("file").agg(*file_aggs))
    if file_stats.selectExpr("min(header) < max(header)").first()[0]:
        raise ValueError(f"the CSV files in {source} have different headers")
    data_df = records.filter("pos > 0").selectExpr("file", "pos", f"{fields} AS fields")
    field_exprs = [
        f"get(fields, {index}) AS {quoted(name)}" for index, name in enumerate(header)
    ]
    if position is None:
        return data_df.selectExpr(*field_exprs)
    # The unpartitioned window has only one row per file. Sort by name length first so part 100000 follows part 99999.
    row_offset = F.sum("size").over(Window.orderBy(length("file"), "file")) - col(
        "size"
    )
    offsets = broadcast(file_stats.select("file", row_offset.alias("earlier")))
    return data_df.join(offsets, "file").selectExpr(
        f"earlier + pos - 1 AS {quoted(position)}", *field_exprs
    )


def _infer_types(raw_df: DataFrame, names: Sequence[str]) -> Columns:
    def infer_type_sql(name: str) -> str:
        text = null_if_missing(quoted(name))
        checks = {
            dtype: f"bool_and({text} RLIKE r'{regex}') IS NOT FALSE"
            for dtype, regex in _TYPE_PATTERNS.items()
        }
        return " ".join(
            [
                "CASE",
                *(f"WHEN {check} THEN '{dtype}'" for dtype, check in checks.items()),
                "ELSE 'string' END",
            ]
        )

    return (
        dict(zip(names, raw_df.selectExpr(*map(infer_type_sql, names)).first()))
        if names
        else {}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Columns,
    further: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file, or files that share a header, casting columns by name to their declared types.

    Undeclared columns are dropped unless `further` is set. Their types are then inferred: double if all values
    are numeric, boolean if all are true or false, and string otherwise. `position` names a new first column
    holding the 0-based row index. Files larger than `get_whole_file_bytes` are split across tasks, even with
    multiline fields, unless they were written by `write_csv`. A header mismatch fails the job, as does an
    invalid cast in ANSI mode; use `saved_csv` for files that may be malformed.
    """
    source = resolve_read_path(spark, path)
    header = read_csv_header(spark, path)
    large_files = (
        spark.read.format("binaryFile")
        .load(source)
        .filter(col("length") > get_whole_file_bytes(spark))
    )
    # An exported file holds at most `RECORDS_PER_FILE` records, all from one task. Splitting it would only add passes.
    is_export = AtomicExport(spark, path).current() is not None
    if position is None and (is_export or large_files.isEmpty()):
        raw_df = (
            spark.read.options(**_READ_OPTIONS)
            .schema(to_ddl(dict.fromkeys(header, "string")))
            .csv(source)
        )
    else:
        raw_df = _read_large_csv(spark, source, header, position)
    if further:
        columns = columns | _infer_types(
            raw_df, [name for name in header if name not in columns]
        )

    def cast_column(name: str, dtype: str) -> str:
        field = quoted(name)
        text = null_if_missing(field)
        if dtype in ("int", "bigint"):
            # Tools without nullable integers write an integer column containing nulls as floats, e.g. 3.0.
            text = f"IF(endswith({field}, '.0'), left({field}, length({field}) - 2), {text})"
        return f"CAST({text} AS {dtype}) AS {field}"

    cast_exprs = [
        cast_column(name, columns[name]) for name in header if name in columns
    ]
    return raw_df.selectExpr(
        *([] if position is None else [quoted(position)]), *cast_exprs
    )
