"""Compression codec selection for Parquet writes."""

from pyspark.sql import DataFrame


def choose_parquet_codec(df: DataFrame) -> str:
    """Return the session's codec if set; otherwise Zstandard if any column is a string, else Snappy.

    Snappy only compresses repeated sequences, so it does not shrink strings such as random IDs.
    """
    default_codec = (
        "zstd" if any(dtype == "string" for _, dtype in df.dtypes) else "snappy"
    )
    return df.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", default_codec
    )
