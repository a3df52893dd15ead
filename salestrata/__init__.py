"""A layered sales warehouse on plain Spark and Parquet: raw, clean and star-schema tables."""

from salestrata.session import build_session
from salestrata.sources.tables import Table, Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
