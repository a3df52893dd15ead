"""CSV exports that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import SparkSession

from salestrata.sources.tables import FileFormat, Table

# A fixed line separator stops the reader from normalizing line breaks inside quoted fields.
_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_export_table(spark: SparkSession, location: str) -> Table:
    """Open a CSV export table for full overwrites; `folders()` locates its current files.

    The files follow RFC 4180 and have headers. Nulls are written as empty fields, and empty strings
    as `""`.
    """
    # Use a null marker that never occurs in the data; otherwise the reader also parses `""` as null.
    read_options = {**_DIALECT, "multiLine": "true", "nullValue": uuid4().hex}
    return Table(
        spark,
        location,
        FileFormat("csv", {**_DIALECT, **_PRESERVE_WHITESPACE_OPTIONS}, read_options),
    )
