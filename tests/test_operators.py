"""Test the operators against brute-force results on data with a hot key, ties and multiple partitions."""

import random
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from rollcall.operators.columns import select_and_rename, rename
from rollcall.operators.counting import unpivot_counts, pivot_counts
from rollcall.operators.joins import repeated_join, salted_join
from rollcall.operators.ordered import (
    deduplicate_by_range,
    running_max,
    running_sum,
    pair_consecutive_rows,
    with_row_number,
    with_running_aggregates,
)
from rollcall.operators.picks import (
    first_per_key,
    last_per_key,
    top_n_per_group,
    with_rank,
)
from rollcall.operators.spelling import find_pairs_within_one_edit
from rollcall.operators.temporal import (
    as_of_join,
    count_following,
    explode_range,
    merge_intervals,
    find_overlapping_intervals,
)
from tests.support import at, to_multiset, physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")

HOUR = timedelta(hours=1)


def make_timestamped_rows(seed, count):
    """Generate (id, key, ts) rows skewed toward key 0, with timestamps spanning a daylight saving transition."""
    rng = random.Random(seed)
    return [
        (
            n,
            rng.choice([0, 0, 0, 1, 2, rng.randrange(3, 30)]),
            at("2023-03-11") + rng.randrange(60) * HOUR,
        )
        for n in range(count)
    ]


def frame(spark, rows, schema="id long, key long, ts timestamp_ntz"):
    return spark.createDataFrame(rows, schema)


def test_renames_apply_simultaneously_and_support_dotted_names(spark):
    df = spark.range(1).select(
        F.lit(1).alias("a"), F.lit(2).alias("b"), F.lit(3).alias("User `ID`.1")
    )
    assert rename(df, {"a": "b", "b": "c"}).columns == ["b", "c", "User `ID`.1"]
    assert select_and_rename(
        df, {"User `ID`.1": "name", "a": "a"}
    ).first().asDict() == {"name": 3, "a": 1}


@pytest.mark.parametrize("names", [["a", "A", "", "a.`b`", "null", "absent"], []])
def test_pivot_and_unpivot_preserve_arbitrary_category_names(spark, names):
    counts = {"a": 1, "A": 2, "": 3, "a.`b`": 4, "null": 5}
    pivoted_df = pivot_counts(
        frame(spark, list(counts.items()), "name string, n long"), "name", "n", names
    )
    assert pivoted_df.columns == names and pivoted_df.count() == 1
    expected = [
        (name, counts.get(name, 0), position) for position, name in enumerate(names, 1)
    ]
    assert unpivot_counts(pivoted_df, "name", "n").collect() == expected


@pytest.mark.parametrize(
    ("pick", "choose"), [(first_per_key, min), (last_per_key, max)]
)
def test_selects_first_or_last_row_per_key(spark, pick, choose):
    rows = make_timestamped_rows(1, 200)
    groups = [
        [row for row in rows if row[1] == key] for key in {row[1] for row in rows}
    ]
    expected = [choose(group, key=lambda row: (row[2], row[0])) for group in groups]
    assert to_multiset(pick(frame(spark, rows), ["key"], ["ts", "id"])) == to_multiset(
        expected
    )


def test_top_n_per_group_is_exact(spark):
    rows = make_timestamped_rows(2, 3000)
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    expected = [
        (*row, rank)
        for key in {row[1] for row in rows}
        for rank, row in enumerate([row for row in sorted_rows if row[1] == key][:3], 1)
    ]
    assert to_multiset(
        top_n_per_group(frame(spark, rows), ["key"], ["ts", "id"], 3)
    ) == to_multiset(expected)


def test_with_rank_gives_ties_equal_rank_and_groups_null_keys(spark):
    rows = [(n, key or None, ts) for n, key, ts in make_timestamped_rows(3, 200)]
    expected = [
        (*row, 1 + sum(key == row[1] and ts > row[2] for _, key, ts in rows))
        for row in rows
    ]
    assert to_multiset(
        with_rank(frame(spark, rows), "key", "ts", "rank")
    ) == to_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = frame(
        spark,
        [
            (n, None if key == 2 else key, ts)
            for n, key, ts in make_timestamped_rows(4, 300)
        ],
    )
    right = frame(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key long, tag string",
    )
    assert to_multiset(
        salted_join(left, right, ["key"], how, rows_per_salt=10)
    ) == to_multiset(left.join(right, "key", how))


@pytest.mark.parametrize("key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, key):
    left = spark.range(4000).withColumn("key", F.lit(key).cast("long")).checkpoint()
    joined_df = salted_join(
        left, spark.range(5).toDF("key"), ["key"], "left", rows_per_salt=50
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_row_numbers_are_consecutive_and_computed_across_partitions(spark):
    rows = make_timestamped_rows(5, 500)
    numbered_df = with_row_number(
        frame(spark, rows), ["ts", F.desc("id")], "place", start=0
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2], -row[0]))
    assert to_multiset(numbered_df) == to_multiset(
        (row_number, *row) for row_number, row in enumerate(sorted_rows)
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8


def test_running_aggregates_carry_across_all_null_partitions(spark):
    values = [5, None, 2] + [None] * 60 + [9, 1]
    df = frame(spark, list(enumerate(values)), "id long, value long")
    result_df = with_running_aggregates(
        df, ["id"], total=running_sum("value"), highest=running_max("value")
    )
    amounts = [value or 0 for value in values]
    expected = zip(
        range(len(values)),
        values,
        accumulate(amounts),
        accumulate(amounts, max),
        strict=True,
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("hot_rows", [40, 1000])
def test_pair_consecutive_rows(spark, hot_rows):
    rows = make_timestamped_rows(6, 300)
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[2], row[0]))
    expected = [
        (earlier[0], later[0])
        for earlier, later in pairwise(sorted_rows)
        if earlier[1] == later[1]
    ]
    pairs_df = pair_consecutive_rows(
        frame(spark, rows), ["key"], ["ts", "id"], hot_rows
    )
    assert "SortMergeJoin" not in physical_plan(pairs_df)
    assert to_multiset(pairs_df.select("earlier.id", "later.id")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("hot_rows", [20, 1000])
def test_deduplicate_by_range(spark, hot_rows):
    rows = [(f"copy of {key}", key) for _, key, _ in make_timestamped_rows(6, 300)] + [
        ("no key", None)
    ] * 30
    deduplicated_df = deduplicate_by_range(
        frame(spark, rows, "text string, key long"), ["key"], hot_rows
    )
    assert ("LeftSemi" in physical_plan(deduplicated_df)) == (hot_rows == 20)
    expected = sorted(set(rows), key=lambda row: (row[1] is not None, row[1]))
    assert deduplicated_df.sortWithinPartitions("key").collect() == expected


def test_as_of_join(spark):
    events = make_timestamped_rows(7, 300)
    states = make_timestamped_rows(8, 150)
    expected = []
    for event_id, key, ts in events:
        prior_states = [
            (since, state_id)
            for state_id, state_key, since in states
            if state_key == key and since <= ts
        ]
        expected += [(event_id, max(prior_states)[1])] if prior_states else []
    states_df = frame(spark, states).toDF("state", "key", "since")
    joined_df = as_of_join(
        frame(spark, events), states_df, ["key"], "ts", ["since", "state"]
    )
    assert to_multiset(joined_df.select("id", "state")) == to_multiset(expected)


def test_count_following(spark):
    anchors = make_timestamped_rows(9, 200)
    events = make_timestamped_rows(10, 300)
    expected = []
    for anchor_id, key, start in anchors:
        timestamps = [
            ts
            for _, event_key, ts in events
            if event_key == key and start <= ts <= start + 3 * HOUR
        ]
        expected.append(
            (anchor_id, key, start, len(timestamps), min(timestamps, default=None))
        )
    assert to_multiset(
        count_following(
            frame(spark, anchors), frame(spark, events), "key", "ts", 3 * HOUR
        )
    ) == to_multiset(expected)


def test_find_overlapping_intervals(spark):
    durations = random.Random(11).choices([None, -1, 0, 1, 1, 2, 9], k=200)
    intervals = [
        (*row, None if duration is None else row[2] + duration * HOUR)
        for row, duration in zip(make_timestamped_rows(11, 200), durations, strict=True)
    ]
    far_future = at("9999-01-01")
    expected = [
        (left[0], right[0])
        for left, right in combinations(intervals, 2)
        if left[1] == right[1]
        and max(left[2], right[2]) < min(left[3] or far_future, right[3] or far_future)
    ]
    df = frame(
        spark, intervals, "id long, key long, since timestamp_ntz, until timestamp_ntz"
    )
    pairs = (
        find_overlapping_intervals(df, "key", "since", "until")
        .select("earlier.id", "later.id")
        .collect()
    )
    assert to_multiset(map(sorted, pairs)) == to_multiset(expected)


def test_explode_range_across_blocks(spark):
    ranges_df = frame(spark, [(1, 25_000), (7, 7), (9, 8)], "low long, high long")
    exploded_df = explode_range(ranges_df, F.col("low"), F.col("high"), "n")
    summary_df = exploded_df.groupBy("low").agg(
        F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n")
    )
    assert to_multiset(summary_df) == to_multiset(
        [(1, 25_000, 25_000, 1, 25_000), (7, 1, 1, 7, 7)]
    )


def test_incremental_interval_merge_matches_single_pass(spark):
    rows = make_timestamped_rows(12, 150)
    expected = []
    for _, key, ts in sorted(rows, key=lambda row: row[1:]):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= 2 * HOUR:
            expected[-1][2:] = [ts, expected[-1][3] + 1]
        else:
            expected.append([key, ts, ts, 1])

    def to_intervals(batch):
        return (
            frame(spark, batch)
            .select("key", "ts", "ts", F.lit(1))
            .toDF("key", "first_ts", "last_ts", "n")
        )

    partial_df = merge_intervals(to_intervals(rows[:70]), ["key"], 2 * HOUR, ["n"])
    assert to_multiset(
        merge_intervals(
            partial_df.union(to_intervals(rows[70:])), ["key"], 2 * HOUR, ["n"]
        )
    ) == to_multiset(expected)


def test_find_pairs_within_one_edit(spark):
    rng = random.Random(13)
    texts = ["".join(rng.choices("ab한🙂", k=rng.randint(1, 4))) for _ in range(120)]
    texts += ["x" * 300 + suffix for suffix in ("", "y", "z", "yz")] * 2
    df = frame(
        spark,
        [(n, text, rng.choice("ppq")) for n, text in enumerate(texts)],
        "id long, t string, s string",
    )
    distance = F.levenshtein("t", "other_t")
    all_pairs_df = df.join(df.toDF("other", "other_t", "s"), "s").filter("id < other")
    expected_df = all_pairs_df.filter(distance <= 1).select("id", "other", distance)
    assert to_multiset(find_pairs_within_one_edit(df, "id", "t", "s")) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("rows_per_salt", [20, 1000])
def test_repeated_join_shuffles_only_right_side(spark, rows_per_salt):
    left = frame(spark, make_timestamped_rows(9, 300))
    right = spark.range(5).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    with repeated_join(left, ["key"], rows_per_salt) as join_left:
        joined_df = join_left(right)
        assert to_multiset(joined_df) == to_multiset(left.join(right, "key"))
        assert physical_plan(join_left(right)).count("ENSURE_REQUIREMENTS") == 1
