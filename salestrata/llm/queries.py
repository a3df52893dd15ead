"""Queries that run the corpus operators with production settings on full input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from salestrata.llm import (
    chat_trees,
    decontamination,
    licences,
    ngram_model,
    packing,
    passage_dedup,
    quality,
    simhash,
    suffix_dedup,
    token_shards,
)
from salestrata.llm.support import jobs
from salestrata.llm.support.tokenizer import default_tokenizer_path
from salestrata.sources.inputs import input_path
from salestrata.sources.scratch import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clusters = simhash.near_duplicate_classes(docs, shingle_words=3, max_distance=2)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = ngram_model.train_ngram_model(
        docs.filter(~is_holdout), scratch_path(spark, "ngrams")
    )
    return ngram_model.score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's training sequences to a bucket, batch and slot."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, default_tokenizer_path())


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are near duplicates of passages in earlier documents."""
    report = passage_dedup.passage_report(read_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id", *_removal_sizes(), "removed", "source_doc_ids", "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and classifier."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the standard licences in each document."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back, and return each document's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    token_shards.write_token_shards(
        docs, output_dir, default_tokenizer_path(), end_id=0
    )
    tokens = token_shards.read_token_shards(spark, output_dir, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def repeated_string_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return removal counts and a digest of each result."""
    deduped = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), 400
    )
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", *_removal_sizes(), digest)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees and return their sizes and digests."""
    tokenizer_path = default_tokenizer_path()
    trees = jobs.store(chat_trees.format_conversations(turns, tokenizer_path))
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return chat_trees.read_conversations(trees, tokenizer_path).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "tree_id",
        "n_tokens",
    )


def _removal_sizes() -> list[Column]:
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return [
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
    ]
