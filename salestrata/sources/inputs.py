"""Readers for the warehouse's Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from salestrata import schemas

INPUT_SCHEMAS = {
    "landed_transactions": schemas.BRONZE_SCHEMA,
    "incoming_transactions": schemas.DELIVERY_SCHEMA,
    "dropped_files": schemas.DROPPED_FILES_SCHEMA,
    "customer_versions": schemas.CUSTOMER_VERSIONS_SCHEMA,
    "customer_updates": schemas.CUSTOMER_UPDATES_SCHEMA,
    "report_filters": schemas.REPORT_FILTERS_SCHEMA,
    "known_locations": schemas.KNOWN_LOCATIONS_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` using its declared schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).parquet(
        input_path(data_dir, name)
    )


def read_with_schema_check(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read external Parquet files, raising if their columns or types do not match `schema`.

    An explicit read schema alone would silently fill missing columns with nulls and drop extra
    ones, so the merged schema from the Parquet footers is validated first.
    """
    schemas.enforce_schema(spark.read.option("mergeSchema", True).parquet(path), schema)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)
