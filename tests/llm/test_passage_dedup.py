import random
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salestrata.llm import crowded_passages
from salestrata.llm.compact_windows import (
    find_consensus_intervals,
    compact_windows,
    could_match,
    find_dense_groups,
    align_shared_shingles,
    find_similar_passages,
    find_candidate_positions,
)
from salestrata.llm.crowded_passages import (
    SEGMENT_SCHEMA,
    _align,
    find_remaining_passages,
)
from salestrata.llm.outlines import merge_outlines
from salestrata.llm.passage_dedup import (
    passage_report,
    remove_repeated_passages,
    repeated_passages,
)
from salestrata.llm.passages import PASSAGE_SCHEMA, PassageSettings
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
    words,
)

INTERVALS = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 30), st.integers(1, 9))
)


def cartesian_nodes(
    hashes: list[int], first: int, last: int, length: int
) -> list[tuple]:
    if last - first + 1 < length:
        return []
    root = min(range(first, last + 1), key=hashes.__getitem__)
    left = cartesian_nodes(hashes, first, root - 1, length)
    return [
        *left,
        (first, root, last),
        *cartesian_nodes(hashes, root + 1, last, length),
    ]


def shingle_set(tokens: list[str]) -> set[tuple]:
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def find_verbatim_repeats(texts: list[list[str]]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a 50-word window seen in an earlier text."""
    first_doc_by_window, repeats = {}, set()
    for doc_id, tokens in enumerate(texts):
        for start in range(len(tokens) - 49):
            if (
                first_doc_by_window.setdefault(
                    tuple(tokens[start : start + 50]), doc_id
                )
                < doc_id
            ):
                repeats.update((doc_id, start + offset) for offset in range(50))
    return repeats


def replace_every_nth_word(tokens: list[str], stride: int, prefix: str) -> list[str]:
    return [
        f"{prefix}{i}" if i % stride == stride // 2 else word
        for i, word in enumerate(tokens)
    ]


def replace_words_at(tokens: list[str], *positions: int) -> list[str]:
    return [f"changed{i}" if i in positions else word for i, word in enumerate(tokens)]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=4), st.integers(1, 9)
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_length(texts, length):
    hashes = [value for text in texts for value in text]
    offsets = np.cumsum([0, *map(len, texts)])
    bounds = zip(offsets, offsets[1:])
    expected = [
        node for a, b in bounds for node in cartesian_nodes(hashes, a, b - 1, length)
    ]
    assert (
        list(zip(*compact_windows(np.array(hashes, np.uint64), offsets, length)))
        == expected
    )


@given(INTERVALS, st.integers(1, 4))
def test_consensus_intervals_count_each_hash_function_once(intervals, min_votes):
    hash_ids, starts, sizes = np.array(intervals, np.int64).reshape(-1, 3).T
    actual = zip(*find_consensus_intervals(hash_ids, starts, starts + sizes, min_votes))
    votes = [
        {h for h, start, size in intervals if start <= pos < start + size}
        for pos in range(40)
    ]
    expected = [pos for pos in range(40) if len(votes[pos]) >= min_votes]
    assert [pos for start, end in actual for pos in range(start, end)] == expected


def test_finds_all_verbatim_repeats_without_false_positives(spark):
    rng, common = random.Random(0), words(160, seed=1)
    texts = []
    for n in range(60):
        start = rng.randint(0, 100)
        shared = common[start : start + (30 if n < 15 else rng.randint(45, 70))]
        texts.append(words(rng.randint(0, 80), 100 + n) + shared + words(40, 200 + n))
    texts += [
        replace_every_nth_word(words(400, seed=2), rng.randint(15, 90), f"e{n}-")
        for n in range(12)
    ]
    texts += [
        words(20, 300 + n) + ["la", "li"][: n % 2 + 1] * (60 + 9 * n) for n in range(4)
    ]
    texts += [texts[3], texts[3], words(49, seed=4), words(49, seed=4)]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))

    covered = set()
    for row in repeated_passages(docs_df).collect():
        passage = texts[row.doc_id][row.first_word :][: row.n_words]
        source = texts[row.source_doc_id][row.source_first_word :][: row.source_n_words]
        shingles = shingle_set(passage)
        source_shingles = shingle_set(source)
        assert row.similarity == pytest.approx(
            len(shingles & source_shingles) / len(shingles | source_shingles)
        )
        assert row.similarity >= 0.8 and min(len(passage), len(source)) >= 50
        assert row.source_doc_id < row.doc_id
        assert (
            " ".join(texts[row.doc_id]).encode()[row.start : row.end]
            == " ".join(passage).encode()
        )
        covered.update(
            (row.doc_id, row.first_word + offset) for offset in range(row.n_words)
        )
    assert covered >= find_verbatim_repeats(texts)


def test_finds_edited_passages_without_verbatim_repeats(spark):
    rows = []
    for n in range(40):
        passage = words(140, seed=n)
        for i, variant in enumerate(
            [
                passage,
                replace_every_nth_word(passage, 48, "a"),
                replace_every_nth_word(passage, 12, "b"),
            ]
        ):
            context = [words(60, seed=1000 * side + 3 * n + i) for side in (1, 2)]
            rows.append((3 * n + i, " ".join(context[0] + variant + context[1])))
    assert not find_verbatim_repeats(
        [split_words(lower_ascii(text)) for _, text in rows]
    )
    removed_counts = defaultdict(list)
    for row in passage_report(make_documents_df(spark, rows)).collect():
        removed_counts[row.doc_id % 3].append(260 - len(split_words(row.text)))
        assert row.source_doc_ids == ([row.doc_id - 1] if row.removed else [])
    assert sum(removed_counts[1]) >= 0.95 * 40 * 140 and max(removed_counts[1]) == 140
    assert not any(removed_counts[0] + removed_counts[2])


def test_removes_passages_with_reordered_sentences(spark):
    orders = [(1, 0)] * 20 + [(0, 2, 1, 3), (3, 2, 1, 0), (1, 0, 3, 2)] * 10
    texts = []
    for n, order in enumerate(orders):
        sentences = [words(30, seed=10 * n + i) for i in range(len(order))]
        texts += [sum(sentences, []), sum((sentences[i] for i in order), [])]
    assert not find_verbatim_repeats(texts)
    report = passage_report(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    removals = {
        row.doc_id: (row.source_doc_ids, row.text) for row in report if row.removed
    }
    assert removals == {n: ([n - 1], "") for n in range(1, len(texts), 2)}


@pytest.mark.parametrize("shifts", [[-30, 30], [30], [-30]])
def test_swapped_sentences_match_with_either_alignment(shifts):
    source = np.arange(56)
    text = np.concatenate([source[30:], np.arange(100, 104), source[:26]])
    alignments = np.array([(shift, 0, 56) for shift in shifts]).T
    assert list(find_similar_passages(text, source, alignments, 46, 0.8)) == [
        (0, 56, 0, 56, 52 / 60)
    ]


@given(st.sets(st.integers(0, 40)), st.integers(1, 12))
def test_dense_groups_match_brute_force(position_set, length):
    positions = sorted(position_set)
    spans = [
        (i, j, positions[j] - positions[i] + 1)
        for j in range(len(positions))
        for i in range(j + 1)
    ]
    dense_spans = [
        (i, j) for i, j, span in spans if span >= length and 5 * (j - i + 1) >= 4 * span
    ]
    actual = zip(*find_dense_groups(np.array(positions, np.int64), length, 0.8))
    expected = {n for i, j in dense_spans for n in range(i, j + 1)}
    assert {n for start, end in actual for n in range(start, end)} == expected


@pytest.mark.parametrize("pairs_of", [combinations, permutations])
def test_finds_near_duplicates_among_later_documents_with_common_lines(spark, pairs_of):
    lines = [words(25, seed=n) for n in range(8)]
    texts = [words(9, 50 + n) + lines[n % 8] + words(9, 150 + n) for n in range(40)]
    # Two lines meet the similarity threshold when separated by one changed word, but not three.
    texts += [lines[0] + [f"a{n}", f"b{n}", f"c{n}"] + lines[1] for n in range(30)]
    line_pairs = list(pairs_of(lines, 2))
    id_offset = len(texts)
    for n, (left, right) in enumerate(line_pairs * 2):
        texts.append([f"é{n}-{i}" for i in range(70)] + left + [f"changed{n}"] + right)
    assert not find_verbatim_repeats(texts)

    # Passages with the same two lines share 42 of 52 shingles, regardless of line order.
    lines_by_doc = {
        id_offset + n: sorted(pair) for n, pair in enumerate(line_pairs * 2)
    }
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    for row in passage_report(docs_df, PassageSettings(sources_per_hash=1)).collect():
        similar_ids = {
            n
            for n in lines_by_doc
            if n < row.doc_id and lines_by_doc[n] == lines_by_doc[row.doc_id]
        }
        if not similar_ids:
            assert row.removed == []
        else:
            assert row.source_doc_ids and set(row.source_doc_ids) <= similar_ids
            assert split_words(row.text) == texts[row.doc_id][:70]


@pytest.mark.parametrize("earlier", [2, 10])
def test_removed_passage_can_still_be_a_source(spark, earlier):
    rows = []
    for group in range(5):
        passage = words(60, seed=group)
        variants = [replace_words_at(passage, 20)] * earlier + [
            passage,
            replace_words_at(passage, 40),
        ]
        for n, variant in enumerate(variants):
            context = [f"own{group}-{n}-{i}" for i in range(40)]
            rows.append(
                (100 * group + n, " ".join(context[:20] + variant + context[20:]))
            )
    report = {
        row.doc_id: row
        for row in passage_report(make_documents_df(spark, rows)).collect()
    }
    last_rows = [report[100 * group + earlier + 1] for group in range(5)]
    actual = [(row.source_doc_ids, len(split_words(row.text))) for row in last_rows]
    assert actual == [([row.doc_id - 1], 40) for row in last_rows]


def test_aligns_every_occurrence_in_hot_bucket_segment(spark):
    passage_a = words(60, seed=1)
    passage_b = words(60, seed=2)
    filler = words(30, seed=3)
    texts = [
        passage_a,
        replace_words_at(passage_a, 30)
        + words(30, seed=4)
        + replace_words_at(passage_a, 30),
        replace_words_at(passage_b, 10, 45)
        + filler
        + replace_words_at(passage_b, 20, 52)
        + filler
        + passage_b,
        replace_words_at(passage_b, 30),
    ]
    rows = [(n, n, 0, len(text), 0, " ".join(text)) for n, text in enumerate(texts)]
    segments_df = spark.createDataFrame(rows, SEGMENT_SCHEMA)
    empty_passages_df = spark.createDataFrame([], PASSAGE_SCHEMA)
    passage_dfs = find_remaining_passages(
        segments_df, empty_passages_df, PassageSettings()
    )
    columns = ["doc_id", "first_word", "n_words", "source_doc_id", "source_first_word"]
    actual = {tuple(row) for df in passage_dfs for row in df.select(columns).collect()}
    assert actual == {(1, 0, 60, 0, 0), (1, 90, 60, 0, 0), (3, 0, 60, 2, 180)}


def test_pairs_with_too_few_shared_shingles_are_not_aligned():
    source = words(60, seed=1)
    texts = [
        replace_words_at(source, 30),
        source[:25] + words(35, seed=2),
        words(60, seed=3),
    ]
    common_fields = {"source_text": " ".join(source), "begin": 0}
    rows = [
        {"doc_id": n, "text": " ".join(text), **common_fields}
        for n, text in enumerate(texts)
    ]
    (aligned,) = _align([pa.RecordBatch.from_pylist(rows)], PassageSettings())
    assert aligned["doc_id"].to_pylist() == [0]


@settings(deadline=None, max_examples=1000)
@given(*[st.lists(st.integers(0, 14), min_size=1, max_size=25)] * 2, st.integers(1, 8))
def test_prefilters_have_no_false_negatives(text, source, length):
    text, source = np.array(text), np.array(source)
    alignments = align_shared_shingles(text, source, np.arange(len(text)))
    source_order = np.argsort(source, kind="stable")
    for similarity in (0.4, 0.8, 1.0):
        thresholds = length, similarity
        if alignments.size and (
            expected := list(
                find_similar_passages(text, source, alignments, *thresholds)
            )
        ):
            assert could_match(text, source[source_order], source_order, *thresholds)
            pruned_alignments = align_shared_shingles(
                text, source, find_candidate_positions(text, source, *thresholds)
            )
            assert (
                list(
                    find_similar_passages(text, source, pruned_alignments, *thresholds)
                )
                == expected
            )


def test_repetitive_texts_with_few_shared_shingles_are_not_aligned():
    source = ["la"] * 40 + ["li"] * 20 + ["lo"] * 40
    texts = [["la"] * 40 + ["lo"] * 40, ["la"] * 39 + ["li"] * 20]
    common_fields = {"source_text": " ".join(source), "begin": 0}
    rows = [
        {"doc_id": n, "text": " ".join(text), **common_fields}
        for n, text in enumerate(texts)
    ]
    (aligned,) = _align([pa.RecordBatch.from_pylist(rows)], PassageSettings())
    assert aligned["doc_id"].to_pylist() == [1]


def test_long_periodic_texts_below_threshold_have_no_candidate_positions():
    text = np.tile(np.arange(30), 200)
    source = np.tile(np.arange(5, 35), 200)
    assert find_candidate_positions(text, source, 46, 0.8).size == 0
    assert find_candidate_positions(text, text, 46, 0.8).size == len(text)


def test_merges_compatible_outlines_and_returns_empty_for_diverse_families():
    outlines_by_family = {
        1: [[5, 0, 6, 1], [5, 0, 7, 2], [5, 0, 7, 3]],
        2: [[5, 0, 6, pos] for pos in range(300)],
        3: [[5, 0], []],
    }
    rows = [
        {"family": family, "outline": outline}
        for family in outlines_by_family
        for outline in outlines_by_family[family]
    ]
    merged = merge_outlines([pa.RecordBatch.from_pylist(rows)])
    expected = [[[5, 0, 6, 1, 7, 2], [5, 0, 7, 3]], [[]], [[]]]
    assert [batch["outline"].to_pylist() for batch in merged] == expected


def make_near_miss_texts(count: int) -> list[list[str]]:
    """Return texts trimmed in 25 ways, each with four unique middle words that prevent a match."""
    common = words(60, seed=1)
    prefixes = [common[i:28] for i in range(5)]
    suffixes = [common[32 : 60 - i] for i in range(5)]
    middles = ([f"own{n}-{i}" for i in range(4)] for n in range(count))
    return [
        prefixes[n % 5] + middle + suffixes[n // 5 % 5]
        for n, middle in enumerate(middles)
    ]


def find_hot_bucket_matches(spark, texts: list[list[str]]) -> set[tuple[int, int]]:
    rows = [(n, n, 0, len(text), 0, " ".join(text)) for n, text in enumerate(texts)]
    segments_df = (
        spark.createDataFrame(rows, SEGMENT_SCHEMA).coalesce(1).localCheckpoint()
    )
    empty_passages_df = spark.createDataFrame([], PASSAGE_SCHEMA)
    passage_dfs = find_remaining_passages(
        segments_df, empty_passages_df, PassageSettings(sources_per_hash=1)
    )
    return {
        (row.doc_id, row.source_doc_id) for df in passage_dfs for row in df.collect()
    }


def test_near_misses_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verified = crowded_passages._verified

    def spy_verified(targets_df, sources_df, pairs_df, settings):
        pair_counts.append(pairs_df.count())
        return original_verified(targets_df, sources_df, pairs_df, settings)

    monkeypatch.setattr(crowded_passages, "_verified", spy_verified)
    texts = make_near_miss_texts(400)
    assert find_hot_bucket_matches(spark, texts) == set()
    assert len(pair_counts) == 1 and pair_counts[0] < 20 * len(texts)


@pytest.mark.parametrize(
    "exceeded",
    [None, "crowded_passages._MOST_FAMILIES"],
    ids=["outlined", "one_by_one"],
)
def test_finds_source_after_many_near_misses(spark, monkeypatch, exceeded):
    if exceeded:
        monkeypatch.setattr(f"salestrata.llm.{exceeded}", 0)
    *texts, last_text = make_near_miss_texts(26)
    # A copy of the last text without its middle words shares 48 of 60 shingles with it.
    assert (26, 25) in find_hot_bucket_matches(
        spark, [*texts, last_text[:28] + last_text[32:], last_text]
    )


def test_removes_passage_from_later_documents_and_preserves_columns(spark, as_if_large):
    passage = generate_text(50, seed=5)
    rows = [
        (1, f"é {passage} one"),
        (2, f"üü\n{passage.replace('k', 'K')}  two"),
        (3, passage),
    ]
    unchanged_rows = [
        (None, passage),
        (2, "another text under the same id"),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows + unchanged_rows)
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (*row, "theirs") for row in [rows[0], (2, "üü\n  two"), *unchanged_rows]
    ]
    assert sort_rows(deduped_df.select("doc_id", "text", "cut").collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("spare, expected", [(0, [1, 4, 8]), (0.25, [1, 3, 6])])
def test_lower_similarity_requires_fewer_matching_hashes(spare, expected):
    configs = [
        PassageSettings(similarity=value, spare_share=spare)
        for value in (0.5, 0.8, 1.0)
    ]
    assert [config.min_agreeing for config in configs] == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
