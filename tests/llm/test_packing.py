from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salestrata.llm.packing import (
    BatchShape,
    find_optimal_boundaries,
    pack_documents,
    plan_batches,
    training_batches,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10
)
BATCH_SHAPE = BatchShape(max_length=256, buckets=4, token_budget=1000)


def total_padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b - size for b in boundaries if b >= size)
        for size, n in histogram.items()
    )


@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    sizes = sorted(histogram)
    actual = find_optimal_boundaries(
        np.array(sizes), np.array([histogram[s] for s in sizes]), num_buckets
    )
    candidates = combinations(sizes[:-1], min(num_buckets, len(sizes)) - 1)
    assert len(actual) <= num_buckets
    assert total_padding(histogram, actual) == min(
        total_padding(histogram, [*b, sizes[-1]]) for b in candidates
    )


def test_assigns_each_token_to_one_batch_within_budget(spark, tokenizer_path):
    rows = [(n, generate_text(n, seed=n)) for n in range(150)] + make_edge_case_rows()
    plan = pack_documents(
        make_documents_df(spark, rows), tokenizer_path, BATCH_SHAPE
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    lengths = [
        (doc_id, len(tokenizer.encode(text or "").ids) + 1) for doc_id, text in rows
    ]
    expected = [
        (i, offset, min(n - offset, 256))
        for i, n in lengths
        for offset in range(0, n, 256)
    ]
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected)

    boundaries = sorted({row.padded_length for row in plan})
    batches = defaultdict(list)
    for row in plan:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 1000 for (_, length), slots in batches.items())
    partial_batch_lengths = [
        length for (_, length), slots in batches.items() if len(slots) < 1000 // length
    ]
    assert (
        len(partial_batch_lengths) == len(set(partial_batch_lengths))
        and len(boundaries) == 4
    )


def test_training_batches_are_padded_and_contain_each_sequence_once(
    spark, tokenizer_path
):
    rows = [
        (n, generate_text(9 * n, seed=n)) for n in range(30)
    ] + make_edge_case_rows()
    actual = []
    for batch in training_batches(
        make_documents_df(spark, rows), tokenizer_path, -1, BATCH_SHAPE
    ).collect():
        (padded_length,) = set(map(len, batch.input_ids))
        assert padded_length * len(batch.input_ids) <= 1000
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, batch.input_ids):
            assert set(ids[length:]) <= {-1}
            actual.append((doc_id, ids[:length]))

    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, -1]) for doc_id, text in rows
    ]
    expected = [
        (i, ids[offset : offset + 256])
        for i, ids in encoded
        for offset in range(0, len(ids), 256)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_splitting_skewed_bucket_preserves_batch_assignments(spark, request):
    rows = [(n, 7 if n % 2 else n) for n in range(300)] + [(400, None)]
    lengths_df = spark.createDataFrame(rows, "doc_id bigint, n_tokens int")
    unsplit_plan = sort_rows(plan_batches(lengths_df, BATCH_SHAPE).collect())
    request.getfixturevalue("as_if_large")
    assert (
        sort_rows(plan_batches(lengths_df.repartition(5), BATCH_SHAPE).collect())
        == unsplit_plan
    )
    assert not {0, 400} & {row[0] for row in unsplit_plan}


def test_empty_input_returns_no_batches(spark, tokenizer_path):
    assert pack_documents(make_documents_df(spark, []), tokenizer_path).isEmpty()
