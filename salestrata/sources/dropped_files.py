"""Parse the CSV and JSON Lines files that point-of-sale systems write to a drop folder.

The input has one row per file, with `file_name` and `file_text`. The decoders return one row per
line, with `file_name`, `status`, the `DELIVERY_SCHEMA` columns and `raw_line`. Lines that match the
schema are marked 'loaded', with no cleaning applied. All others are marked 'rejected' and preserved
in `raw_line`, so malformed lines are never lost and never fail the job.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from salestrata.functions.money import finite
from salestrata.functions.text import ascii_lower, is_full_match, non_empty_lines
from salestrata.schemas import DELIVERY_SCHEMA, to_ddl

LOADED = "loaded"
REJECTED = "rejected"

# Possessive quantifiers prevent regex backtracking on long or truncated fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER_PATTERN = "-?[0-9]++"
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"-?[0-9]*+\.?[0-9]*+",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a drop folder as one row per file, in the schema that the decoders expect."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            substring_index("path", "/", -1).alias("file_name"),
            col("content").cast("string").alias("file_text"),
        )
    )


def check_csv_headers(files: DataFrame) -> DataFrame:
    """Check that each CSV header has exactly the expected columns and report any schema drift."""
    header = col("header")
    expected = lit(list(DELIVERY_SCHEMA))
    return _split_csv_files(files).select(
        "file_name",
        "accepted",
        array_join(sort_array(array_except(expected, header)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(header, expected)), ",").alias(
            "unknown_columns"
        ),
        greatest(size("lines") - 1, lit(0)).cast("bigint").alias("data_lines"),
    )


def decode_csv(files: DataFrame) -> DataFrame:
    """Parse the data lines of each CSV file with a valid header, using that file's column order.

    Fields are parsed with a regex because `from_csv` accepts truncated quoted fields and corrupts
    control characters.
    """
    positions = transform(
        lit(list(DELIVERY_SCHEMA)), lambda name: array_position("header", name)
    )
    data_lines = when(col("accepted"), F.slice("lines", 2, size("lines")))
    lines = (
        _split_csv_files(files)
        .withColumn("places", positions.cast("array<int>"))
        .select("file_name", "places", explode(data_lines).alias("line"))
        .hint("rebalance")
        .withColumn("fields", _parse_csv_fields(col("line")))
    )
    raw_fields = lines.withColumns(
        {
            name: element_at("fields", col("places")[index])
            for index, name in enumerate(DELIVERY_SCHEMA)
        }
    )
    values = {
        name: _try_cast(col(name), dtype) for name, dtype in DELIVERY_SCHEMA.items()
    }
    is_valid = col("transaction_id").isNotNull()
    for name, value in values.items():
        is_valid &= col(name).isNull() | value.isNotNull()
    return _with_load_status(raw_fields.withColumn("fits", is_valid), values)


def decode_json_lines(files: DataFrame) -> DataFrame:
    """Parse the JSON Lines files. Missing keys become null and unknown keys are ignored.

    `from_json` ignores trailing content after the first value. To detect it, each line is wrapped
    in an array and followed by a sentinel record holding the line's hash. The sentinel is the
    second element only if the line has no trailing content.
    """
    lines = (
        files.filter(col("file_name").endswith(".jsonl"))
        .select("file_name", explode(non_empty_lines(col("file_text"))).alias("line"))
        .hint("rebalance")
    )
    line_hash = xxhash64("line")
    envelope = concat(
        lit('{"records":['), "line", lit(',{"product_id":'), line_hash, lit("}]}")
    )
    schema = f"records array<struct<{to_ddl(DELIVERY_SCHEMA)}>>, corrupt string"
    parsed = lines.withColumn(
        "parsed", from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )

    record = get("parsed.records", 0)
    is_valid = (
        col("parsed.corrupt").isNull()
        & get("parsed.records", 1)["product_id"].eqNullSafe(line_hash)
        & record["transaction_id"].isNotNull()
    )
    return _with_load_status(
        parsed.withColumn("fits", is_valid),
        {name: record[name] for name in DELIVERY_SCHEMA},
    )


def _split_csv_files(files: DataFrame) -> DataFrame:
    header_cols = split(ascii_lower(get("lines", 0)), ",")
    return (
        files.filter(col("file_name").endswith(".csv"))
        .select("file_name", non_empty_lines(col("file_text")).alias("lines"))
        .withColumn("header", coalesce(header_cols, array()))
        .withColumn("accepted", sort_array("header") == lit(sorted(DELIVERY_SCHEMA)))
    )


def _parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, converting empty fields to null.

    Returns null unless the line has exactly one well-formed field per schema column.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unescaped).otherwise(field),
        )

    is_well_formed = is_full_match(
        line, ",".join([_CSV_FIELD_PATTERN] * len(DELIVERY_SCHEMA))
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"))
    return when(is_well_formed, transform(fields, unquote))


def _try_cast(raw_value: Column, dtype: str) -> Column:
    """Cast a string column to `dtype`, returning null for invalid values."""
    if dtype not in _NUMERIC_PATTERNS:
        return raw_value
    number = when(
        is_full_match(raw_value, _NUMERIC_PATTERNS[dtype]), raw_value.try_cast(dtype)
    )
    return finite(number) if dtype == "double" else number


def _with_load_status(lines: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    is_valid = col("fits")
    return lines.select(
        "file_name",
        when(is_valid, LOADED).otherwise(REJECTED).alias("status"),
        *[when(is_valid, value).alias(name) for name, value in values.items()],
        when(~is_valid, col("line")).alias("raw_line"),
    )
