"""Parse CSV files saved by previous runs, which may have different headers and malformed records.

Spark's CSV source requires the same header in every file, so these files are parsed with regular
expressions and their columns are resolved by name, per file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from cornerwise.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from cornerwise.schemas import MATCHUP_SCHEMA, Columns
from cornerwise.sources.csv_tables import FIELD_PATTERN, null_if_missing, split_fields
from cornerwise.sources.run_files import (
    MATCHUP_FILE,
    first_pos,
    explode_and_repartition,
)

_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"


def _cast_field(text: str, dtype: str) -> str:
    """Return SQL that casts a field to `dtype`, yielding null if it is invalid. Integers may be written like 3.0."""
    if dtype in ("int", "bigint"):
        integer_part = f"try_cast(substring_index({text}, '.', 1) AS {dtype})"
        return rf"IF({text} RLIKE r'\A *{INTEGER_PATTERN}(\.0*)? *\z', {integer_part}, NULL)"
    if dtype == "double":
        return rf"IF({text} RLIKE r'\A *({DECIMAL_PATTERN}|[+-]?(inf|Infinity)) *\z', double({text}), NULL)"
    return f"try_cast({text} AS {dtype})"


def _split_files(files: DataFrame) -> DataFrame:
    """Split each matchup file into `run_id, first_pos, header, records`, skipping blank lines."""
    csv_files = files.filter(col("file_name") == MATCHUP_FILE).withColumn(
        "first_pos", first_pos(files)
    )
    split_df = csv_files.selectExpr(
        "*",
        f"explode(array(regexp_extract_all(content, r'{_RECORD_PATTERN}'))) AS records",
    )
    return split_df.filter("size(records) > 0").selectExpr(
        "run_id",
        "first_pos",
        f"{split_fields('records[0]')} AS header",
        "slice(records, 2, size(records)) AS records",
    )


def saved_matchups(files: DataFrame, columns: Columns = MATCHUP_SCHEMA) -> DataFrame:
    """Parse matchup files into `run_id, pos` and the declared columns, plus `fault` and raw `record` if rejected.

    Missing columns are null and extra columns are ignored. Short records are padded with nulls. Records
    with too many fields, or with a value that cannot be cast to its column type, are rejected.
    """
    names_sql = ", ".join(f"'{name}'" for name in columns)
    mapped_df = _split_files(files).selectExpr(
        "run_id",
        "first_pos",
        "records",
        "size(header) AS width",
        f"transform(array({names_sql}), name -> int(array_position(header, name)) - 1) AS places",
    )
    split_df = explode_and_repartition(mapped_df, "width", "places").selectExpr(
        "*", f"{split_fields('record')} AS fields"
    )
    aligned_df = split_df.selectExpr(
        "run_id",
        "pos",
        "record",
        "size(fields) > width AS too_wide",
        f"transform(places, place -> {null_if_missing('get(fields, place)')}) AS texts",
    )
    raw_values = {name: f"texts[{index}]" for index, name in enumerate(columns)}
    typed_df = aligned_df.selectExpr(
        "*",
        *(
            f"{_cast_field(raw_values[name], dtype)} AS {name}"
            for name, dtype in columns.items()
        ),
    )
    cast_error_cases = " ".join(
        f"WHEN {name} IS NULL AND {raw_values[name]} IS NOT NULL THEN '{name} is no {dtype}'"
        for name, dtype in columns.items()
        if dtype != "string"
    )
    validated_df = typed_df.selectExpr(
        "*",
        f"CASE WHEN too_wide THEN 'too many fields' {cast_error_cases} END AS fault",
    )
    return validated_df.selectExpr(
        "run_id", "pos", *columns, "fault", "nvl2(fault, record, NULL) AS record"
    )


def parse_header_columns(files: DataFrame) -> DataFrame:
    """Return `run_id, column_name, place` for each distinct header name. Duplicates use the first occurrence."""
    first_record = (
        f"explode(array(regexp_extract(content, r'{_RECORD_PATTERN}'))) AS record"
    )
    first_chunks = files.filter(
        (col("file_name") == MATCHUP_FILE) & (first_pos(files) == 0)
    )
    records = first_chunks.selectExpr("run_id", first_record).filter("record <> ''")
    headers = records.selectExpr("run_id", f"{split_fields('record')} AS header")
    columns_df = headers.selectExpr(
        "*", "explode(array_distinct(header)) AS column_name"
    )
    return columns_df.selectExpr(
        "run_id", "column_name", "int(array_position(header, column_name)) - 1 AS place"
    )


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Return `run_id, pos, record, fields, width` for each data record, where `width` is the header's field count."""
    records = explode_and_repartition(
        _split_files(files).withColumn("width", size("header")), "width"
    )
    return records.selectExpr(
        "*", f"explode(array({split_fields('record')})) AS fields"
    )


def explode_cells(records: DataFrame, *keep_cols: str) -> DataFrame:
    """`run_id, pos, place, value` for the `saved_records` without too many fields, padded and with gaps as null."""
    explode_expr = "posexplode(concat(fields, array_repeat('', width - size(fields)))) AS (place, field)"
    cells = records.filter("size(fields) <= width").selectExpr(
        "run_id", "pos", *keep_cols, explode_expr
    )
    return cells.selectExpr(
        "run_id", "pos", *keep_cols, "place", f"{null_if_missing('field')} AS value"
    )


def infer_column_types(columns: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `present` and `missing` value counts and an `inferred_type` to the output of `parse_header_columns`."""
    value_counts = cells.groupBy("run_id", "place").agg(
        expr("count(value) AS present"),
        expr("count_if(value IS NULL) AS missing"),
        expr(rf"count_if(value RLIKE r'\A *{INTEGER_PATTERN} *\z') AS integers"),
        expr(rf"count_if(value RLIKE r'\A *{DECIMAL_PATTERN} *\z') AS numbers"),
    )
    type_expr = """
        CASE WHEN present > 0 AND missing = 0 AND integers = present THEN 'integer'
             WHEN numbers = present THEN 'float'
             ELSE 'string' END AS inferred_type"""
    column_stats = columns.join(value_counts, ["run_id", "place"], "left").fillna(0)
    return column_stats.selectExpr(
        "run_id", "column_name", "place", "present", "missing", type_expr
    )


def inferred_types(files: DataFrame) -> DataFrame:
    """Return the type that schema inference would assign to each column of each file.

    A single placeholder such as `--` turns a numeric column into `string`, and a single missing value
    turns an integer column into `float`. Records with too many fields are ignored.
    """
    return infer_column_types(
        parse_header_columns(files), explode_cells(parse_csv_records(files))
    ).withColumnRenamed("place", "pos")
