import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salestrata.llm.suffix_arrays import build_lcp_array, build_suffix_array
from salestrata.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

BYTE_CHUNKS = st.sampled_from(
    [b"\0", b"a", b"b", b"\xff", b"ab" * 40, b"\0" * 9, b"a" * 300]
)


def reference_suffix_dedup(rows, width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return results


def assert_dedup_matches_reference(spark, rows, width: int, **options) -> None:
    result_rows = remove_duplicate_substrings(
        make_documents_df(spark, rows), width, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_suffix_dedup(rows, width))


@settings(deadline=None)
@given(st.lists(BYTE_CHUNKS, max_size=20).map(b"".join))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected)
    assert build_lcp_array(data, suffix_array).tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]


def test_removes_400_byte_duplicates_and_keeps_399_byte_duplicates(spark):
    ascii_text = generate_text(400, seed=1).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:400]
    below_threshold = ascii_text[500:899]
    repeated_text = generate_text(90, seed=2)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        f"{repeated_text} | {generate_text(30, seed=3)} | {repeated_text}",
        ascii_text[1000:1250],
        ascii_text[1250:1500],
        ascii_text[1000:1500],
        "y" * 400,
        "z" * 401,
        "é" + ascii_text[1600:1999],
        "ĩ" + ascii_text[1600:1999],
    ]
    assert_dedup_matches_reference(
        spark, [*enumerate(texts), *make_edge_case_rows()], 400
    )


@pytest.mark.parametrize("width", [1, 9, 24])
def test_hot_anchors_are_merged_across_shards(spark, width):
    rng = random.Random(width)

    def random_text(size: int) -> str:
        return "".join(rng.choices("abc", k=size))

    rows = [
        (n, random_text(rng.randint(0, 60)) + "a common sentence" + random_text(20))
        for n in range(200)
    ]
    assert_dedup_matches_reference(
        spark, [*rows, (0, "q" + random_text(40))], width, shard_bytes=2000
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()
