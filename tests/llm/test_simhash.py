import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from salestrata.llm import simhash
from salestrata.llm.support.components import connected_components
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    split_words,
    words,
)
from tests.support import physical_plan


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    tokens = split_words(lower_ascii(text))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def reference_clusters(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], fingerprint, cluster_id)
        for row, fingerprint, cluster_id in zip(rows, fingerprints, cluster_ids)
    ]


def make_near_duplicate_chain() -> list[tuple[int, str]]:
    """Return rows that each differ from the previous by one word, forming near-duplicate chains."""
    tokens, rows = words(500, seed=1), []
    for step in range(60):
        tokens[step * 8] = f"edit{step}"
        rows.append((500 - step, " ".join(tokens)))
    return [*rows, (600, rows[0][1].replace(" ", "\n ").replace("k", "K"))]


def test_clusters_match_all_pairs_reference(spark):
    rows = make_near_duplicate_chain() + make_edge_case_rows()
    expected = reference_clusters(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    actual = simhash.near_duplicate_classes(make_documents_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(0, 512), (1, 4), (2, 512), (2, 6), (4, 40)]
)
def test_splitting_hot_buckets_preserves_near_duplicate_pairs(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(0, 3)) for _ in range(200)]
    fingerprints = sorted(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    )
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    actual = simhash.find_near_duplicate_pairs(
        fingerprints_df, max_distance, bucket_limit
    ).collect()
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_fingerprint_variants_of_small_parquet_table_are_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "fingerprints")
    spark.range(100).selectExpr("xxhash64(id) AS fingerprint").write.parquet(path)
    assert "Broadcast" not in physical_plan(
        simhash.find_near_duplicate_pairs(spark.read.parquet(path), 2)
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(20)]
        + [(999, n) for n in range(100, 160)]
        + [(500, 500)]
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    expected = dict.fromkeys(range(1, 21), 0) | dict.fromkeys(
        [*range(101, 160), 999], 100
    )
    assert sort_rows(actual) == sort_rows(expected.items())


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (4, None),
        (5, ""),
        (None, "a b c"),
    ]
    docs_df = make_documents_df(spark, [*rows, (6, "something else entirely")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(doc_id, "theirs") for doc_id in (2, 4, 6, None)]
    assert sort_rows(deduped_df.select("doc_id", "copy").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert simhash.near_duplicate_classes(make_documents_df(spark, [])).isEmpty()
