"""Turn a raw corpus into training batches: filter, deduplicate, decontaminate and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. Every
stage except the last preserves the schema of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from salestrata.llm import decontamination, packing, passage_dedup, quality, simhash
from salestrata.llm.queries import read_table
from salestrata.llm.support import jobs
from salestrata.llm.support.tokenizer import default_tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a classifier trained on `labels`."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.drop_low_quality(
        docs, quality.train_quality_model(training_docs, labels)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages with a near duplicate in an earlier document and recompute `n_chars`."""
    deduped_df = passage_dedup.remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item, verbatim or with different parameters."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def length_bucket_packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack all remaining tokens into training batches."""
    return packing.pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", length_bucket_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each stage's output to Parquet."""
    return _checkpoint_stage(read_table(spark, sf_dir, "documents"), sf_dir)


@jobs.stored_result
def _checkpoint_stage(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = jobs.store(stage(docs.sparkSession, docs, sf_dir))
    return docs
