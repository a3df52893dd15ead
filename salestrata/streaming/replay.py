"""Backfill a streaming job by replaying a historical table through it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, pmod, xxhash64

from salestrata.functions.search import collect_sorted_values
from salestrata.sources.compression import choose_parquet_codec
from salestrata.sources.paths import SharedPath
from salestrata.sources.scratch import scratch_path
from salestrata.streaming.job import StreamingJob


def replay(job: StreamingJob, df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay `df` through the job in up to `num_batches` batches and return the job's result.

    Rows with an ingestion timestamp are replayed as complete loads, oldest first. The job stops
    after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    root = SharedPath(spark, scratch_path(spark, "replay"))
    staging_dir = root / "staged"
    input_dir = root / "inbox"
    writer = _assign_replay_batches(df, num_batches).write.partitionBy("instalment")
    writer.parquet(str(staging_dir), compression=choose_parquet_codec(df))

    staged_names = staging_dir.names()
    partition_names = [f"instalment={batch_id}" for batch_id in range(num_batches)]
    batch_dirs = [
        staging_dir / name for name in partition_names if name in staged_names
    ]
    if not batch_dirs:
        # Replay one empty batch so the job still creates its tables.
        df.write.parquet(str(staging_dir / "empty"))
        batch_dirs = [staging_dir / "empty"]

    input_dir.make_folder()
    for batch_id, batch_dir in enumerate(batch_dirs):
        batch_dir.move_to(input_dir / str(batch_id))
        # Each file mixes rows from the batch's loads, so the batch must not be split.
        job.start(str(input_dir), max_batch_bytes=None).awaitTermination()
    job.finish()
    return job.result()


def _assign_replay_batches(df: DataFrame, num_batches: int) -> DataFrame:
    if num_batches == 1 or "ingestion_timestamp" not in df.columns:
        return df.withColumn("instalment", pmod(xxhash64(*df.columns), num_batches))
    loads_df = df.select("ingestion_timestamp").distinct()
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries_expr = percentile_approx("ingestion_timestamp", quantiles).alias(
        "starts"
    )
    (boundaries,) = collect_sorted_values(loads_df.agg(boundaries_expr))
    return boundaries.with_count_up_to(df, col("ingestion_timestamp"), "instalment")
