"""Test the generic operators against brute-force references on skewed data with nulls and duplicates."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from martwatch.operators import joins, keys, ordering, quality
from martwatch.operators.asof import nearest_join
from martwatch.operators.execution import run_concurrently
from martwatch.operators.rows import latest_rows, count_row_changes, count_rows
from martwatch.operators.statistics import describe
from tests.building import ago, make_df
from tests.comparing import assert_rows_equal, collect_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def series(chance):
    """Rows of (group, step, value), skewed toward one group and with mostly null values."""
    return [
        (chance.choice("aaaabc"), step, chance.choice([None] * 9 + [step]))
        for step in range(-40, 200)
    ]


def reference_neighbours(rows):
    for group, step, value in rows:
        group_rows = [row for row in rows if row[0] == group]
        preceding = [
            other_value
            for _, other_step, other_value in group_rows
            if other_step < step and other_value is not None
        ]
        following = [
            other_value
            for _, other_step, other_value in group_rows
            if other_step > step and other_value is not None
        ]
        yield group, step, value, (preceding or [None])[-1], (following or [None])[
            0
        ], sum(other_step <= step for _, other_step, _ in group_rows)


def with_neighbours_and_position(df, order):
    df = ordering.with_previous(df, order, {"before": F.col("value")})
    df = ordering.with_next(df, order, {"after": F.col("value")})
    return ordering.with_row_number(df, order).select(
        "grp", "step", "value", "before", "after", "position"
    )


def test_windows_sliced_by_column_match_unsliced_windows(spark, series):
    df = make_df(spark, "grp string, step int, value int", series)
    sliced_df = df.withColumn("week", F.floor(F.col("step") / 7))
    assert_rows_equal(
        collect_rows(
            with_neighbours_and_position(
                sliced_df, ordering.Ordering(["grp"], ["step"], "week")
            )
        ),
        reference_neighbours(series),
    )


@pytest.mark.parametrize(
    ("group_rows", "listed"), [(1_000, 9), (50, 9), (1, 9), (1, 1)]
)
def test_windows_sliced_by_sampled_ranges_match_unsliced_windows(
    spark, series, monkeypatch, sql_conf, group_rows, listed
):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", group_rows)
    monkeypatch.setattr(ordering, "MAX_LISTED_GROUPS", listed)
    sql_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_df(spark, "grp string, step int, value int", series)
    assert_rows_equal(
        collect_rows(
            with_neighbours_and_position(
                *ordering.slice_large_groups(df, ["grp"], ["step"])
            )
        ),
        reference_neighbours(series),
    )


def test_large_group_is_split_into_balanced_slices(spark, sql_conf):
    sql_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    df = spark.range(900_000).selectExpr(
        "if(id < 300000, -1, id DIV 10) AS grp", "xxhash64(id) AS step"
    )
    assert (
        ordering.slice_large_groups(df.filter("grp >= 0"), ["grp"], ["step"])[1].slices
        is None
    )
    sliced_df, order = ordering.slice_large_groups(df, ["grp"], [F.desc("step")])
    assert (
        sliced_df.groupBy("grp", order.slices).count().agg(F.max("count")).first()[0]
        < 45_000
    )
    numbered_df = ordering.with_row_number(sliced_df, order).filter("grp = -1")
    summary_df = numbered_df.agg(
        F.count_distinct("position"),
        F.max_by("position", "step"),
        F.min_by("position", "step"),
    )
    assert tuple(summary_df.first()) == (300_000, 1, 300_000)


def test_latest_rows_ranks_nulls_lowest_and_groups_null_keys(spark):
    df = make_df(
        spark,
        "k string, a int, b int",
        [("x", None, 9), ("x", 1, 1), ("x", 1, 2), (None, 1, 1), (None, 2, 0)],
    )
    assert_rows_equal(
        collect_rows(latest_rows(df, ["k"], ["a", "b"])), [("x", 1, 2), (None, 2, 0)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_joins_match_plain_joins(spark, chance, sql_conf, how):
    sql_conf(SHUFFLE_JOIN_CONF)
    df = make_df(
        spark,
        "k int, n int",
        [(chance.choice([1, 1, 1, None, n]), n % 5) for n in range(600)],
    )
    lookup_df = make_df(
        spark, "k int, v int", [(k, -k) for k in range(1, 600, 2)] + [(1, 0), (None, 0)]
    )
    expected = collect_rows(df.join(lookup_df, "k", how))
    assert_rows_equal(
        collect_rows(joins.adaptive_join(df, lookup_df, ["k"], how)), expected
    )
    assert_rows_equal(
        collect_rows(joins.lookup_join(df, lookup_df, ["k"], how)), expected
    )


def test_many_to_many_join_matches_plain_join(spark, chance, sql_conf):
    sql_conf(SHUFFLE_JOIN_CONF)
    left_df = make_df(
        spark,
        "k int, a int",
        [(chance.choice([1, 2, -1, None, n, n]), n) for n in range(300)] + [(3, 0)],
    )
    right_df = make_df(
        spark,
        "k int, b int",
        [(chance.choice([1, 3, -2, None, n, n]), n) for n in range(300)] + [(2, None)],
    )
    assert_rows_equal(
        collect_rows(joins.many_to_many_join(left_df, right_df, "k")),
        collect_rows(left_df.join(right_df, "k", "left")),
    )
    (hot_keys_with_null,) = joins.find_hot_keys(right_df, ["k"])
    joined_df = joins.many_to_many_join(left_df, right_df, "k", [], hot_keys_with_null)
    assert_rows_equal(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "k", "left"))
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, uniform_df: joins.lookup_join(skewed_df, uniform_df, ["k"]),
        lambda skewed_df, uniform_df: joins.many_to_many_join(
            skewed_df, uniform_df, "k"
        ),
        lambda skewed_df, uniform_df: joins.many_to_many_join(
            uniform_df, skewed_df, "k"
        ),
    ],
)
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, sql_conf, join):
    sql_conf({**SHUFFLE_JOIN_CONF, "spark.sql.shuffle.partitions": "24"})
    skewed_df = spark.range(0, 9_000, 1, 24).selectExpr("if(id % 3 = 0, 0, id) AS k")
    joined_df = join(skewed_df, spark.range(9_000).selectExpr("id AS k", "-id AS v"))
    partition_sizes = Counter(
        collect_rows(joined_df.select(F.spark_partition_id()))
    ).values()
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_aqe_applies_skew_join_between_two_aggregations(spark, sql_conf, capsys):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    sql_conf({f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings})
    sql_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    sql_conf({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    joined_df = (
        joins.adaptive_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        .groupBy("k")
        .max("v", "count")
    )
    joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("listed", [0, 100])
def test_filter_by_keys_matches_full_composite_key(spark, monkeypatch, listed):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed)
    schema = "n bigint, name string, day date"
    day = date(2025, 3, 1)
    matching_keys = [(-(2**63), "it's \\ ${é}", day), (2, "", day)]
    df = make_df(
        spark,
        schema,
        [
            *matching_keys,
            *matching_keys,
            (2, matching_keys[0][1], day),
            (None, "", day),
        ],
    )
    filtered_df = joins.filter_by_keys(
        df,
        make_df(
            spark,
            schema,
            [*matching_keys, matching_keys[0], (None, "", day), (3, "x", day)],
        ),
    )
    assert_rows_equal(collect_rows(filtered_df), matching_keys * 2)
    assert joins.filter_by_keys(df, df.limit(0)).isEmpty()


def test_count_row_changes_matches_duplicates_one_to_one(spark):
    before_df, after_df = (
        make_df(spark, "v int", zip(values))
        for values in ([1, 1, 1, None, 2], [1, None, None, 3])
    )
    assert collect_rows(count_row_changes(before_df, after_df, ["v"])) == [(5, 4, 2, 3)]
    assert collect_rows(
        count_row_changes(before_df.limit(0), after_df.limit(0), ["v"])
    ) == [(0, 0, 0, 0)]


def test_key_profile_reports_row_count_and_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(keys, "HOT_ROWS", 500)
    profile = keys.KeyProfile(
        spark.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k"), "id", "k"
    )
    hot_key_hash = spark.range(1).select(F.xxhash64("id")).first()[0]
    assert (profile.row_count, profile.hot["id"], profile.hot["k"]) == (
        9_000,
        [],
        [hot_key_hash],
    )


def test_with_group_size_adds_row_count_per_group(spark, series):
    group_sizes = Counter(group for group, _, _ in series)
    result_df = joins.with_group_size(
        make_df(spark, "grp string, step int, value int", series), ["grp"], "size"
    )
    assert_rows_equal(
        collect_rows(result_df), [(*row, group_sizes[row[0]]) for row in series]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_surrogate_keys_stay_distinct_when_hashes_collide(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_COLLISIONS", broadcast_limit)
    df = make_df(
        spark, "id string", [(f"id-{n % 300}",) for n in range(700)] + [("",), (" ",)]
    )
    keyed_rows = collect_rows(
        keys.KeyProfile(df, "id", bits=8).with_surrogate_key("sk")
    )
    assert len(keyed_rows) == 702
    assert len(set(keyed_rows)) == len({key for _, key in keyed_rows}) == 302
    assert min(key for _, key in keyed_rows) >= 0
    assert_rows_equal(
        collect_rows(
            keys.KeyProfile(df.repartition(3), "id", bits=8).with_surrogate_key("sk")
        ),
        keyed_rows,
    )


def test_describe_returns_exact_medians(spark, chance):
    groups = {
        "one": [5.0],
        "far apart": [-1e9, 1e9],
        "ties": [1.0, 2.0, 2.0, 2.0, 9.0, 9.0],
        "zeros": [-0.0, 0.0, 1.0, -1.0],
        "one band": [3600 + chance.random() / 100 for _ in range(200)],
        None: [chance.gauss(0, 100) for _ in range(301)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no value", None)]
    df = make_df(spark, "grp string, x double", rows)

    def summarize(values):
        return (
            len(values),
            min(values),
            max(values),
            statistics.fmean(values),
            statistics.median(values),
        )

    assert_rows_equal(
        collect_rows(describe(df, ["grp"], "x")),
        [(name, *summarize(values)) for name, values in groups.items()],
    )
    assert_rows_equal(
        collect_rows(describe(df.filter("grp = 'ties'"), [], "x")),
        [summarize(groups["ties"])],
    )
    assert collect_rows(describe(df.filter("x IS NULL"), [], "x")) == [
        (0, None, None, None, None)
    ]


def test_nearest_join_finds_closest_reading_at_any_distance(
    spark, chance, any_group_size
):
    left_rows = [
        (chance.choice("aaabc"), ago(minutes=chance.randrange(-20, 120)))
        for _ in range(150)
    ]
    left_rows += [("a", ago(days=400)), ("a", None)]
    readings = [
        (chance.choice("aab"), ago(minutes=4 * chance.randrange(25)), -n, n)
        for n in range(40)
    ]
    readings_by_group = defaultdict(list)
    for reading in readings:
        readings_by_group[reading[0]].append(reading)

    def find_nearest_value(group, ts):
        candidates = readings_by_group[group] if ts else []
        return min(
            (
                (abs(reading_ts - ts), reading_ts, -rank, value)
                for _, reading_ts, rank, value in candidates
            ),
            default=[None],
        )[-1]

    left_df = make_df(spark, "grp string, at timestamp", left_rows)
    readings_df = make_df(
        spark, "grp string, at timestamp, rank int, value int", readings
    )
    joined_df = nearest_join(
        left_df, readings_df, ["grp"], "at", "value", prefer=["rank"]
    )
    assert_rows_equal(
        collect_rows(joined_df),
        [(group, ts, find_nearest_value(group, ts)) for group, ts in left_rows],
    )


def test_quality_checks_count_failures_and_only_not_null_rejects_nulls(spark):
    child_rows = [
        (1, "Y", 1),
        (1, "y", 7),
        (1, "", 7),
        (2, None, None),
        (None, "N", 2),
        (None, "N", 1),
    ]
    tables = {
        "child": make_df(spark, "id int, flag string, parent int", child_rows),
        "parent": make_df(spark, "id int", [(1,), (1,), (2,), (None,)]),
    }
    checks = [
        quality.Unique("child", "id"),
        quality.NotNull("child", "id"),
        quality.AcceptedValues("child", "flag", ("Y", "N")),
        quality.Relationship("child", "parent", "parent", "id"),
        quality.Relationship("child", "id", "parent"),
    ]
    assert_rows_equal(
        collect_rows(
            quality.run_checks(tables, checks),
            "column_name",
            "test",
            "failures",
            "status",
        ),
        [
            ("id", "unique", 1, "fail"),
            ("id", "not_null", 2, "fail"),
            ("flag", "accepted_values", 2, "fail"),
            ("parent", "relationships", 2, "fail"),
            ("id", "relationships", 0, "pass"),
        ],
    )
    assert_rows_equal(
        collect_rows(
            quality.violations(tables, checks), "column_name", "value", "occurrences"
        ),
        [
            ("id", "1", 3),
            ("id", None, 2),
            ("flag", "y", 1),
            ("flag", "", 1),
            ("parent", "7", 2),
        ],
    )


def test_row_counts_include_empty_dataframes(spark):
    assert_rows_equal(
        collect_rows(
            count_rows({"some": spark.range(3), "none": spark.range(0)}, "name")
        ),
        [("some", 3), ("none", 0)],
    )


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
