"""Check the full-table queries on sample documents against pure Python references."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salestrata.llm import queries
from tests.llm.corpus import lower_ascii, split_words
from tests.llm.test_ngram_model import ReferenceKneserNey
from tests.llm.test_passage_dedup import find_verbatim_repeats
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_simhash import reference_clusters
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(folder) -> list[tuple[int, str]]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def test_simhash_classes(spark, folder, rows):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in reference_clusters(rows)
    ]
    assert_same_rows(queries.simhash_classes(spark, folder), expected)


def test_language_model_scores(spark, folder, rows):
    holdout_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = ReferenceKneserNey(
        [text for doc_id, text in rows if doc_id not in holdout_ids], 3
    )
    num_train_tokens = sum(reference_model.plain.values())
    actual = queries.language_model_scores(spark, folder).collect()
    assert all(
        (row.held_out, row.train_tokens)
        == (row.doc_id in holdout_ids, num_train_tokens)
        for row in actual
    )
    expected = [(doc_id, *reference_model.scores(text)) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, *row[2:4], *row[5:]) for row in actual], expected)


def test_passage_removals_leave_no_verbatim_repeats(spark, folder, rows):
    actual = sorted(queries.passage_removals(spark, folder).collect())
    assert find_verbatim_repeats([split_words(lower_ascii(text)) for _, text in rows])
    assert not find_verbatim_repeats(
        [split_words(lower_ascii(row.text)) for row in actual]
    )
    sizes = [
        (row.doc_id, len((row.text or "").encode()) + row.n_removed) for row in actual
    ]
    assert sizes == [(doc_id, len(text.encode())) for doc_id, text in rows]


def test_benchmark_contamination_finds_every_quoted_item(spark, folder, rows):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    contaminated_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    actual = (
        queries.benchmark_contamination(spark, folder).filter("contaminated").collect()
    )
    assert (
        contaminated_ids
        and contaminated_ids <= {row.doc_id for row in actual}
        and len(actual) < 0.06 * len(rows)
    )


def test_quality_verdicts(spark, folder, rows):
    actual = queries.quality_verdicts(spark, folder).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_document_licences(spark, folder, rows):
    actual = queries.document_licences(spark, folder).collect()
    mit_doc_ids = {
        doc_id
        for doc_id, text in rows
        if "Released under the MIT License." in text.split("\n")
    }
    assert len(actual) == len(rows)
    assert {row.doc_id for row in actual if "MIT" in row.licences} == mit_doc_ids


def test_token_shard_checksums(spark, folder, rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [np.array([*tokenizer.encode(text).ids, 0], "<u4") for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    assert_same_rows(queries.token_shard_checksums(spark, folder), expected)


def test_repeated_string_removals(spark, folder, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_suffix_dedup(rows, 400)
    ]
    assert_same_rows(queries.repeated_string_removals(spark, folder), expected)
