"""Read and write JSON records: one array per file for run outputs, and JSON Lines for tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline_outer,
    json_object_keys,
    lit,
    replace,
    struct,
    when,
    xxhash64,
)

from cornerwise.functions.missing import number_sql, normalize_nulls
from cornerwise.operators.skew import lookup_join
from cornerwise.schemas import Columns, to_ddl, quoted
from cornerwise.sources.folders import (
    AtomicExport,
    materialize,
    resolve_read_path,
    write_single_file,
)
from cornerwise.sources.split_records import RecordSyntax, split_records

_JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
# Unquoted literals that Python writes but standard JSON does not allow.
_NON_FINITE_LITERALS = ("NaN", "-Infinity", "Infinity")
_WHITESPACE = r"[ \t\r\n]*+"
_INDENT = " " * 4


def _bracket_transition(piece: str) -> tuple[str, str]:
    delimiters = (
        rf"""concat(regexp_replace({piece}, r'(?s)\\.|[^"\[\]{{\\]++', ''), '}}')"""
    )
    brackets = f"""regexp_replace({delimiters}, '"[^"]*+"?', '')"""
    return (
        f"NOT endswith({brackets}, '}}')",
        f"2 * length(translate({brackets}, ']}}', '')) - length({brackets})",
    )


# Split on closing braces rather than newlines, so the formatting of the array does not matter.
_JSON_ARRAY_SYNTAX = RecordSyntax("}", _bracket_transition, depth=1)


def write_json(records: DataFrame, path: str) -> None:
    """Write JSON Lines, replacing any previous output. Null fields are included, and NaN is written as null."""
    writer = normalize_nulls(records, empty_texts=False).write.option(
        "ignoreNullFields", False
    )
    AtomicExport(records.sparkSession, path).publish(writer.json)


def write_json_array(records: DataFrame, order: Sequence[str], path: str) -> None:
    """Write a single new file with an indented array of objects, sorted by the `order` columns, which are dropped.

    `order` must be a unique key. Null fields are included, NaN is written as null, and infinities are unquoted.
    """

    def format_field(name: str, dtype: str) -> Column:
        as_array = f"to_json(array({quoted(name)}))"
        value = (
            f"string({number_sql(name)})"
            if dtype == "double"
            else f"substr({as_array}, 2, length({as_array}) - 2)"
        )
        return concat(
            lit(f"{2 * _INDENT}{json.dumps(name)}: "),
            expr(f"coalesce({value}, 'null')"),
        )

    fields = concat_ws(
        ",\n",
        *(format_field(name, dtype) for name, dtype in records.drop(*order).dtypes),
    )
    comma = when(
        struct(*order) == records.agg(F.max(struct(*order))).scalar(), ""
    ).otherwise(",")
    objects = records.orderBy(*order).select(
        concat(lit(_INDENT + "{\n"), fields, lit(f"\n{_INDENT}}}"), comma)
    )
    write_single_file(
        records.sparkSession, path, objects.write.mode("append").text, "[\n", "]\n"
    )


def read_json(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on any line that does not match it."""
    return spark.read.json(
        resolve_read_path(spark, path), schema=to_ddl(columns), mode="FAILFAST"
    )


def parse_json_records(files: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Parse each file's `content` into `records`, which is null unless the content is a JSON array of objects.

    The declared `keys` are read as variants. This distinguishes a missing key from a null value, and
    keeps a type mismatch from invalidating the record or its file.
    """
    # Spark would accept a single object as an array and ignore trailing text. Wrapping the content detects
    # both: the wrapper's sentinel key is only reached if the content is a single value. The content cannot
    # forge the sentinel, which is its own hash. The second, strict parse allows only `_NON_FINITE_LITERALS`.
    sentinel = xxhash64("content").cast("string")
    wrapped = strict_json = concat(
        lit('{"records":'), "content", lit(',"'), sentinel, lit('":0}')
    )
    for literal in _NON_FINITE_LITERALS:
        strict_json = replace(strict_json, lit(literal), lit("null"))
    root_keys = json_object_keys(strict_json)
    schema = f"records array<struct<{', '.join(f'{key}: variant' for key in keys)}>>"
    parsed = when(
        root_keys == array(lit("records"), sentinel),
        from_json(wrapped, schema, _JSON_READ_OPTIONS),
    )
    # Parse inside a generator so it runs once per file and predicate pushdown cannot duplicate it.
    parsed_df = files.select("*", inline_outer(array(parsed)))
    valid_records = expr(
        "IF(forall(records, record -> record IS NOT NULL), records, NULL)"
    )
    return parsed_df.withColumn("records", valid_records).drop("content")


def split_arrays(spark: SparkSession, path: str, larger_than: int = 0) -> DataFrame:
    """Split JSON array files into `file, pos, content`: a one-element array per object, then an empty array.

    Files are never loaded as a single value, so they can be any size. A file that `parse_json_records` would
    reject, for an error anywhere in it, yields a single row with null content.
    """
    elements = split_records(
        spark, path, _JSON_ARRAY_SYNTAX, larger_than=larger_than, keep_unfinished=False
    ).selectExpr(
        "file",
        "pos",
        "octet_length(record) AS bytes",
        rf"regexp_extract(record, r'\A{_WHITESPACE}[\[,]?', 0) AS lead",
        rf"substr(record, length(lead) + 1) RLIKE r'\A{_WHITESPACE}\]{_WHITESPACE}\}}\z' AS closes",
        "regexp_replace(lead, r'\\s', '') = CASE WHEN pos = 0 THEN '[' WHEN closes THEN '' ELSE ',' END AS is_led",
        "IF(closes, '[]', concat('[', substr(record, length(lead) + 1), ']')) AS content",
    )
    # In a valid file, only the last chunk ends with a brace that was appended rather than read from the file.
    file_checks = (
        parse_json_records(elements, ["name"])
        .groupBy("file")
        .agg(
            expr(
                "bool_and((is_led AND array_size(records) = int(NOT closes)) <=> true) AS all_parse"
            ),
            expr("min(IF(closes, pos, NULL)) = max(pos) AS ends_once"),
            expr("sum(bytes) - 1 AS found_length"),
        )
    )
    large_files = (
        spark.read.format("binaryFile").load(path).filter(col("length") > larger_than)
    )
    files = large_files.selectExpr("_metadata.file_path AS file", "length").join(
        file_checks, "file", "left"
    )
    invalid_df = materialize(
        files.filter(
            "(all_parse AND ends_once AND found_length = length) IS NOT TRUE"
        ).select("file")
    )
    valid_df = lookup_join(
        elements.select("file", "pos", "content"),
        invalid_df,
        "file",
        "left_anti",
        spread_by=["pos"],
    )
    return valid_df.union(invalid_df.selectExpr("file", "0L", "NULL"))


def cast_variant(variant: str, dtype: str) -> str:
    """Return SQL that casts a variant to `dtype`. NaN, empty strings and incompatible values become null."""
    if dtype == "string":
        is_nan = (
            f"string({variant}) = 'NaN' AND schema_of_variant({variant}) <> 'STRING'"
        )
        return f"IF(string({variant}) = '' OR {is_nan}, NULL, string({variant}))"
    is_number = f"schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN')"
    number = f"try_cast({variant} AS double)"
    if dtype == "double":
        return f"IF({is_number}, nanvl({number}, NULL), NULL)"
    return f"IF({is_number} AND {number} % 1 = 0, try_cast({variant} AS {dtype}), NULL)"
