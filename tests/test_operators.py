"""Test the generic operators against brute-force results and check their handling of key skew."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from salestrata.operators import ordering
from salestrata.operators.blocks import Blocks
from salestrata.operators.intervals import (
    MAX_SHORT_HISTORY_VERSIONS,
    point_in_time_join,
)
from salestrata.operators.joins import anti_join, lookup
from salestrata.operators.medians import lower_median, value_counts
from salestrata.operators.merge import AmbiguousMergeError, merge
from salestrata.operators.picking import (
    number_duplicates,
    deterministic_sample,
    top_k_per_key,
)
from salestrata.session import session_settings
from salestrata.sources.scratch import materialize
from tests.support import assert_same_rows, max_partition_fraction, physical_plan

NUMBERS_SCHEMA = {"key": "bigint", "place": "bigint", "value": "bigint"}
NAMES_SCHEMA = {"key": "bigint", "name": "string"}


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return skewed rows in which key 1 and the null key each account for about 40%."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([1, 1, None, None, rng.randrange(40)]),
            position,
            rng.choice([None, *range(9)]),
        )
        for position in range(1000)
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def stored(frame, skewed):
    return materialize(frame(skewed, NUMBERS_SCHEMA).repartition(16))


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_brute_force(stored, skewed, any_size, keys):
    value, position = col("value"), col("place")
    scanned_df = ordering.scan_in_order(
        stored,
        keys,
        ["place"],
        number=ordering.row_number(),
        so_far=ordering.running_sum(position),
        whole=ordering.total(position),
        record=ordering.preceding_max(value),
        known=ordering.forward_fill(value),
        before=ordering.previous_row("value"),
        after=ordering.next_row("value"),
    )
    groups = {}
    for row in sorted(skewed, key=lambda row: row[1]):
        groups.setdefault(row[0] if keys else None, []).append(row)
    expected = {}
    for rows in groups.values():
        positions, values = [row[1] for row in rows], [row[2] for row in rows]
        for i, row in enumerate(rows):
            expected[row] = (
                i + 1,
                sum(positions[: i + 1]),
                sum(positions),
                max((x for x in values[:i] if x is not None), default=None),
                next((x for x in values[i::-1] if x is not None), None),
                (values[i - 1],) if i else None,
                tuple(values[i + 1 : i + 2]) or None,
            )
    actual = scanned_df.collect()
    assert len(actual) == len(skewed)
    assert {row[:3]: row[3:] for row in actual} == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_splits_single_group_across_partitions(stored, as_if_large, keys):
    hot_key_df = stored.filter("key = 1")
    scanned_df = ordering.scan_in_order(
        hot_key_df, keys, ["place"], number=ordering.row_number()
    )
    assert max_partition_fraction(scanned_df) < 0.4


def test_ordered_scan_splits_identical_rows_with_tie_breaker(spark, as_if_large):
    df = ordering.with_tie_breaker(spark.range(500).select(lit(1).alias("key")), "tie")
    scanned_df = ordering.scan_in_order(
        df, ["key"], ["tie"], number=ordering.row_number()
    )
    assert sorted(row.number for row in scanned_df.collect()) == list(range(1, 501))
    assert max_partition_fraction(scanned_df) < 0.4


@pytest.mark.parametrize("column, at", [("place", 1), ("value", 2)])
def test_lower_median_matches_brute_force(stored, skewed, any_size, column, at):
    groups = {}
    for row in skewed:
        if row[at] is not None:
            groups.setdefault(row[0], []).append(row[at])
    expected = [
        (key, sorted(values)[(len(values) - 1) // 2]) for key, values in groups.items()
    ]
    assert_same_rows(
        lower_median(value_counts(stored, ["key"], column), ["key"], column), expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "full"])
@pytest.mark.parametrize("many_null_keys", [False, True])
def test_lookup_matches_plain_join(frame, stored, any_size, how, many_null_keys):
    entries = [
        (1, "heavy"),
        (2, None),
        (3, "light"),
        (99, "unused"),
        (None, "unreachable"),
    ]
    names_df = frame(entries, NAMES_SCHEMA)
    joined_df = lookup(stored, names_df, ["key"], how, many_null_keys)
    assert_same_rows(joined_df, stored.join(names_df, "key", how))


def test_lookup_broadcasts_only_small_tables(spark, frame, stored):
    names_df = materialize(frame([(1, "heavy")], NAMES_SCHEMA))
    assert "SortMergeJoin" not in physical_plan(lookup(stored, names_df, ["key"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "SortMergeJoin" in physical_plan(lookup(stored, names_df, ["key"]))


def test_lookup_spreads_identical_hot_key_rows_across_partitions(
    spark, frame, as_if_large
):
    duplicates_df = spark.range(0, 1000, 1, 50).select(expr("id div 1000").alias("key"))
    assert (
        max_partition_fraction(
            lookup(duplicates_df, frame([(0, "heavy")], NAMES_SCHEMA), ["key"])
        )
        < 0.4
    )


@pytest.mark.parametrize("threshold", ["-1", "1k", "10m"])
def test_anti_join_returns_unmatched_rows_at_any_broadcast_threshold(
    spark, frame, threshold
):
    df = frame([(1, "stored"), (-1, "new"), (None, "keyless")], NAMES_SCHEMA)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        unmatched_df = anti_join(df, spark.range(1000).toDF("key"), ["key"])
        assert_same_rows(unmatched_df, [(-1, "new"), (None, "keyless")])


def test_top_k_applies_partial_limit_before_shuffle(stored, skewed):
    top_df = top_k_per_key(stored, ["key"], [desc("place")], 2, "rank")
    positions = sorted((row[1] for row in skewed if row[0] is None), reverse=True)
    assert_same_rows(
        top_df.filter("key IS NULL").select("rank", "place"), zip([1, 2], positions)
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_duplicates_are_numbered_from_one(frame, any_size):
    df = frame([(1, "many")] * 45 + [(2, None)] * 20 + [(None, "one")], NAMES_SCHEMA)
    expected = [(1, "many", n) for n in range(1, 46)] + [
        (2, None, n) for n in range(1, 21)
    ]
    assert_same_rows(number_duplicates(df, ["key"]), [*expected, (None, "one", 1)])


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_ids(num_partitions: int, seed: int) -> set[int]:
        ids_df = spark.range(0, 20_000, 1, num_partitions)
        return {
            row.id for row in deterministic_sample(ids_df, ["id"], 0.1, seed).collect()
        }

    assert sample_ids(1, seed=42) == sample_ids(13, seed=42) != sample_ids(13, seed=43)
    assert abs(len(sample_ids(1, seed=42)) - 2000) < 150
    with pytest.raises(ValueError, match="between 0 and 1"):
        deterministic_sample(spark.range(1), ["id"], 10, seed=42)


@pytest.mark.parametrize(
    "numbers, levels",
    [(range(-9, 10), 5), ([-(2**63), 1 - 2**63, -1, 0, 2**63 - 2, 2**63 - 1], 64)],
)
def test_range_and_point_share_one_block_iff_point_is_in_range(frame, numbers, levels):
    bounds = [(low, high) for low in numbers for high in numbers]
    ranges_df = frame(bounds, {"low": "bigint", "high": "bigint"})
    points_df = frame([(number,) for number in numbers], {"number": "bigint"})
    blocks = Blocks("axis")
    joined_df = blocks.covering(ranges_df, col("low"), col("high"), lit(levels)).join(
        blocks.containing(points_df, col("number"), lit(levels)), blocks.keys
    )
    expected = [
        (low, high, x) for low, high in bounds for x in numbers if low <= x <= high
    ]
    assert_same_rows(joined_df.select("low", "high", "number"), expected)


def test_point_in_time_join_selects_latest_valid_version(frame):
    rng = random.Random(3)

    def make_timestamp(hours: int) -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=hours)

    version_counts = {
        1: 1,
        2: MAX_SHORT_HISTORY_VERSIONS,
        3: MAX_SHORT_HISTORY_VERSIONS + 1,
        4: 3 * MAX_SHORT_HISTORY_VERSIONS,
        None: 3,
    }
    versions = [
        (
            key,
            make_timestamp(start),
            make_timestamp(start + rng.choice([1, 1, 2, 5, 90])),
            rng.choice([None, start]),
        )
        for key, num_versions in version_counts.items()
        for start in rng.sample(range(0, 600, 2), num_versions)
    ]
    versions += [
        (key, make_timestamp(301), make_timestamp(end), -1)
        for key, end in [(2, 301), (4, 200)]
    ]
    events = [
        (key, make_timestamp(hours))
        for key in [*version_counts, 5]
        for hours in range(-1, 700)
    ]
    events += [(4, None), (1, None), (4, make_timestamp(300)), (4, make_timestamp(300))]

    def get_expected_label(key, event_time):
        history = [
            version for version in versions if key and event_time and version[0] == key
        ]
        valid_versions = [
            version for version in history if version[1] <= event_time < version[2]
        ]
        return max(valid_versions)[3] if valid_versions else None

    timestamp_type = "timestamp_ntz"
    joined_df = point_in_time_join(
        frame(events, {"key": "int", "time": timestamp_type}),
        frame(
            versions,
            {
                "key": "int",
                "valid_from": timestamp_type,
                "valid_to": timestamp_type,
                "label": "int",
            },
        ),
        "key",
        "time",
        ["label"],
    )
    assert_same_rows(
        joined_df, [(*event, get_expected_label(*event)) for event in events]
    )


def _merge_names(target_df, source_df, **options):
    values = {"key": col("source.key"), "name": col("source.name")}
    key = col("key")
    return merge(
        target_df,
        source_df,
        target_key=key,
        source_key=key,
        update=values,
        insert=values,
        **options,
    )


def test_merge_updates_matched_and_inserts_unmatched_rows(frame, any_size):
    int_key_schema = {"key": "int", "name": "string"}
    target_df = frame(
        [(1, "a"), (1, "b"), (2, "locked"), (3, "c"), (4, None), (None, "d")],
        int_key_schema,
    )
    source_df = frame(
        [(1, "x"), (2, "y"), (4, "w"), (5, "z"), (None, "e"), (None, "e")], NAMES_SCHEMA
    )
    merged_df = _merge_names(
        target_df, source_df, update_when=col("target.name") != "locked"
    )
    assert merged_df.dtypes == target_df.dtypes
    unchanged = [(2, "locked"), (3, "c"), (4, None), (None, "d")]
    assert_same_rows(
        merged_df, [(1, "x"), (1, "x"), *unchanged, (5, "z"), (None, "e"), (None, "e")]
    )


def test_merge_rejects_duplicate_source_keys(frame):
    with pytest.raises(AmbiguousMergeError, match="2 rows for key 9"):
        _merge_names(
            frame([(1, "a")], NAMES_SCHEMA), frame([(9, "x"), (9, "y")], NAMES_SCHEMA)
        )
