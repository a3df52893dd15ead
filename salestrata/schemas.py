"""Schemas of the warehouse's inputs, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

DELIVERY_SCHEMA: Schema = {
    "transaction_id": "string",
    "customer_id": "bigint",
    "product_id": "bigint",
    "txn_timestamp": "string",
    "quantity": "int",
    "price": "double",
    "customer_location": "string",
}

BRONZE_SCHEMA: Schema = {**DELIVERY_SCHEMA, "ingestion_timestamp": "timestamp_ntz"}

DROPPED_FILES_SCHEMA: Schema = {"file_name": "string", "file_text": "string"}

CUSTOMER_VERSIONS_SCHEMA: Schema = {
    "customer_id": "bigint",
    "customer_location": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}

CUSTOMER_UPDATES_SCHEMA: Schema = {
    "customer_id": "bigint",
    "customer_location": "string",
    "update_ts": "timestamp_ntz",
    "ingestion_timestamp": "timestamp_ntz",
}

REPORT_FILTERS_SCHEMA: Schema = {
    "filter_id": "bigint",
    "date_from": "date",
    "date_to": "date",
    "customer_id": "bigint",
    "product_id": "bigint",
}

KNOWN_LOCATIONS_SCHEMA: Schema = {"location_name": "string"}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the expected schema."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select columns in schema order; raise on missing columns, extra columns or type mismatches."""
    if sorted(df.dtypes) != sorted(schema.items()):
        raise SchemaMismatchError(
            f"expected columns {list(schema.items())}, got {df.dtypes}"
        )
    return df.select(*schema)
