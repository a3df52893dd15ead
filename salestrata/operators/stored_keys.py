"""Key lookups against a stored table that avoid shuffling the whole table.

Small key sets are broadcast. For larger sets, a broadcast Bloom filter discards most non-matching
stored keys. If the filter would also be too large, the lookup uses an index stored alongside the
table and bucketed by key, so the join shuffles only the lookup keys. Each table write is indexed
once, on first use.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from salestrata.operators.key_filter import BloomFilter, bloom_anti_join
from salestrata.operators.skew import is_broadcastable, materialize_if_large
from salestrata.sources import catalog
from salestrata.sources.compression import choose_parquet_codec
from salestrata.sources.paths import SharedPath
from salestrata.sources.tables import Table

BUCKETS_SETTING = "spark.salestrata.keyBuckets"


def find_existing_keys(table: Table, lookup_keys: DataFrame) -> DataFrame:
    """Return stored keys that match a single-column DataFrame, with the table's partition column."""
    (key,) = lookup_keys.columns
    columns = [key, *filter(None, [table.partition_by])]
    if is_broadcastable(lookup_keys):
        return (
            table.read_stored()
            .select(columns)
            .join(broadcast(lookup_keys), key, "left_semi")
        )
    if lookup_keys.dtypes == [(key, table.schema[key])] and (
        bloom_filter := BloomFilter.of(lookup_keys)
    ):
        _, candidates = bloom_filter.split(table.read_stored().select(columns), key)
    else:
        candidates = _read_bucketed_index(table, columns)
    return candidates.join(lookup_keys.hint("shuffle_hash"), key, "left_semi")


def filter_new_rows(table: Table, rows: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in the table, or all rows if the table does not exist yet."""
    if not table.exists():
        return rows
    rows = materialize_if_large(rows)
    return bloom_anti_join(
        rows, find_existing_keys(table, rows.select(key)).select(key)
    )


def _read_bucketed_index(table: Table, columns: list[str]) -> DataFrame:
    """Read `columns` from the index bucketed by the first column, indexing any new writes first."""
    spark, key = table.spark, columns[0]
    index_root = SharedPath(spark, f"{table.location}/index/{'-'.join(columns)}")
    default_buckets = max(
        map(int, index_root.names()),
        default=spark.conf.get("spark.sql.shuffle.partitions"),
    )
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
    index_path = index_root / str(num_buckets)
    indexed_folders = index_path.names()
    for write in table.writes:
        if write.folder not in indexed_folders:
            staging_path = index_path / f"draft-{uuid4().hex}"
            _write_buckets(
                table.read_stored([write]).select(columns), num_buckets, staging_path
            )
            staging_path.move_to(index_path / write.folder)
    index_table = catalog.register_external_table(
        spark,
        str(index_path),
        {**{column: table.schema[column] for column in columns}, "write_id": "string"},
        f"PARTITIONED BY (write_id) CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS",
        [write.folder for write in table.writes],
    )
    return (
        spark.table(index_table)
        .filter(catalog.live_rows_predicate(table))
        .select(columns)
    )


def _write_buckets(rows: DataFrame, num_buckets: int, path: SharedPath) -> None:
    """Write bucketed Parquet files through a temporary external table.

    Spark only supports bucketed writes to named tables. Dropping an external table keeps its files.
    """
    spark, key = rows.sparkSession, rows.columns[0]
    staging_table = f"{catalog.FILES_DATABASE}.draft_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog.FILES_DATABASE}")
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        staging_table,
        "parquet",
        path=path.qualified(),
        compression=choose_parquet_codec(rows),
    )
    spark.sql(f"DROP TABLE {staging_table}")
