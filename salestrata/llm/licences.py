"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

Following the SPDX matching guidelines, the canonical form ignores case, whitespace, punctuation,
comment markers, list numbering, copyright lines and spelling variants. The full text is looked up
by digest, as is each paragraph and line, since most documents include their licence in that form.
Matching is exact: changing a single word prevents a match.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from salestrata.llm.licence_texts import standard_texts
from salestrata.llm.support import jobs

# Maps spelling variants to their canonical form. Entries are stems with spaces removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LEADING_PUNCTUATION = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
_RIGHTS_RESERVED = rf"(?:\n{_LEADING_PUNCTUATION}all rights reserved)?"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h]|i{1,3})[.)](?=[ \t]+\S)"
_IGNORED_AT_LINE_START = (
    rf"(?md)^{_LEADING_PUNCTUATION}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_NUMBER})"
)
_NON_WORD_CHARS = r"[^a-z\n&\p{L}\p{N}]++"


def standard_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with a `licence` identifier and `text` per known wording."""
    entries = [{"licence": licence, "text": text} for licence, text in standard_texts()]
    parsed = from_json(
        lit(json.dumps(entries)), "array<struct<licence: string, text: string>>"
    )
    return spark.tvf.inline(parsed)


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of `<licence>.txt` files, the layout used by the SPDX list."""
    licence_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return (
        spark.read.text(folder, wholetext=True)
        .select(licence_id, "value")
        .toDF("licence", "text")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's `doc_id`, sorted list of detected `licences` and canonical `digest`.

    A catalogue entry matches if it equals the document's full text (which sets `is_licence_text`),
    if it equals one of the document's paragraphs or lines, or if all its paragraphs appear among
    them. Null and empty texts never match, and null or empty catalogue entries are ignored. Rows
    with the same ID (including null) and text are deduplicated.
    """
    if catalogue is None:
        catalogue = standard_licences(docs.sparkSession)
    # Materialise the digests so Spark can choose a broadcast or shuffle join from their actual size.
    catalogue_digests = jobs.store(_build_catalogue_digests(catalogue))
    canonical = jobs.select_id_and_text(docs).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        canonical_lines("text").alias("lines"),
    )
    parts = concat(
        array(_remove_newlines("lines")),
        _split_paragraphs("lines"),
        split("lines", "\n"),
    )
    doc_digests = canonical.select(
        "doc_id", "text_hash", posexplode(array_distinct(parts)).alias("index", "part")
    ).withColumn("digest", sha2("part", 256))

    is_full_text = col("index") == 0
    joined = doc_digests.join(catalogue_digests, "digest", "left").filter(
        is_full_text | col("licence").isNotNull()
    )
    candidates = joined.groupBy(
        "doc_id", "text_hash", "licence", "wording", "needed"
    ).agg(
        collect_set("digest").alias("parts"),
        F.max(when(is_full_text, col("digest"))).alias("entire"),
    )
    is_complete = size("parts").eqNullSafe(col("needed"))
    matches_by_doc = candidates.groupBy("doc_id", "text_hash").agg(
        collect_list(when(is_complete, struct("licence", "parts"))).alias("carried"),
        bool_or(is_complete & col("entire").isNotNull()).alias("is_licence_text"),
        F.max("entire").alias("digest"),
    )
    licences = sort_array(
        array_distinct(_drop_subsumed_matches(col("carried"))["licence"])
    )
    return matches_by_doc.select(
        "doc_id", licences.alias("licences"), "is_licence_text", "digest"
    )


def canonical_lines(text: Column | str) -> Column:
    """Normalise licence text to lowercase letters and digits, preserving line breaks."""
    lines = regexp_replace(lower(coalesce(text, lit(""))), _IGNORED_AT_LINE_START, "")
    lines = regexp_replace(lines, _NON_WORD_CHARS, "")
    # This is the only two-word variant, so it is the only one that can span a line break.
    lines = replace(lines, lit("copyright\nowner"), lit("copyright\nholder"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = replace(lines, lit(variant), lit(canonical))
    return lines


def _remove_newlines(lines: Column | str) -> Column:
    return replace(lines, lit("\n"))


def _split_paragraphs(lines: str) -> Column:
    return array_remove(transform(split(lines, "\n\n+"), _remove_newlines), "")


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop matches that are a strict subset of another, such as BSD-2-Clause within BSD-3-Clause."""

    def is_strict_subset(match: Column, other: Column) -> Column:
        is_subset = size(array_except(match["parts"], other["parts"])) == 0
        return is_subset & (size(match["parts"]) < size(other["parts"]))

    return F.filter(
        matches,
        lambda match: ~exists(matches, lambda other: is_strict_subset(match, other)),
    )


def _build_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Hash each entry in full and by paragraph. `needed` is the number of digests a match requires."""
    canonical = catalogue.select(
        "licence", canonical_lines("text").alias("lines")
    ).dropna()
    segmentations = array(
        array(_remove_newlines("lines")), array_distinct(_split_paragraphs("lines"))
    )
    entry_parts = canonical.filter(_remove_newlines("lines") != "").withColumn(
        "parts", explode(segmentations)
    )
    return entry_parts.select(
        "licence",
        xxhash64(_remove_newlines("lines")).alias("wording"),
        size("parts").alias("needed"),
        explode(transform("parts", lambda part: sha2(part, 256))).alias("digest"),
    ).distinct()
