"""All hostnames in these tests are fictitious."""

import random

from martwatch.llm.url_filters import ACTIONS, filter_captures, build_validity_intervals
from tests.building import ago, make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import with_conflicting_columns


def day(offset):
    return None if offset is None else ago(days=100 - offset)


def make_list_entries(spark, *rows):
    """Build a DataFrame of URL list entries from (pattern, action, listed day, expiry day) tuples."""
    schema = "pattern string, action string, listed_at timestamp, expires_at timestamp, category string"
    return make_df(
        spark,
        schema,
        [(*entry, day(start), day(end), "spam") for *entry, start, end in rows],
    )


def make_captures(spark, rows):
    indexed_rows = [
        (index, url, day(fetch_day)) for index, (url, fetch_day) in enumerate(rows)
    ]
    return make_df(spark, "n int, url string, fetched_at timestamp", indexed_rows)


def test_entry_is_valid_until_expired_or_superseded(spark):
    entries_df = make_list_entries(
        spark,
        *[("a.test", "block", 1, None)] * 2,
        ("https://WWW.A.test/", "remove", 3, None),
        ("a.test", "allow", 5, None),
        ("a.test", "block", 5, 6),
        ("a.test", "allow", 8, None),
        ("b.test", "block", 4, 4),
        *[
            ("c.test", "unknown", 1, None),
            ("c.test", None, 1, None),
            ("c.test", "block", None, None),
        ],
        *[(pattern, "block", 1, None) for pattern in (None, "", "/path")],
    )
    assert_rows_equal(
        collect_rows(
            build_validity_intervals(entries_df),
            "pattern",
            "action",
            "valid_from",
            "valid_to",
        ),
        [
            ("a.test", "block", day(1), day(3)),
            ("a.test", "block", day(5), day(6)),
            ("a.test", "allow", day(8), None),
        ],
    )


def test_applies_most_specific_rule_valid_at_fetch_time(spark):
    entries_df = make_list_entries(
        spark,
        ("bad.test", "block", 2, 6),
        ("bad.test/ok", "allow", 4, None),
        ("3.4", "block", 0, None),
    )
    expected = {
        ("http://bad.test/", 1): True,
        ("http://bad.test/", 2): False,
        ("http://bad.test/", 6): True,
        ("http://bad.test/", None): True,
        (" HTTPS://user:pw@Deep.Sub.BAD.test.:8080?q=1#f", 3): False,
        ("http://notbad.test/bad.test", 3): True,
        ("http://bad.test@good.test/", 3): True,
        ("http://www.bad.test/ok/page", 3): False,
        ("http://www.bad.test//%6Fk/page", 4): True,
        ("http://bad.test/okay", 4): False,
        ("http://bad.test/ok/../%zz", 4): False,
        ("http://bad.test" + "/long" * 5_000, 4): False,
        ("http://1.2.3.4/", 4): True,
        ("", 3): True,
        (None, 3): True,
    }
    captures_df = with_conflicting_columns(make_captures(spark, [*expected, *expected]))
    result_df = filter_captures(
        captures_df, with_conflicting_columns(entries_df)
    ).orderBy("n")
    assert (
        collect_rows(result_df, "kept", "rule")
        == [(is_kept, "rule") for is_kept in expected.values()] * 2
    )


def test_point_in_time_join_matches_brute_force_lookup(spark, sql_conf):
    sql_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    rng = random.Random(1)
    patterns = ["hot.test"] * 4 + [
        "a.hot.test",
        "a.hot.test/x",
        "hot.test/x/y",
        "cold.test",
    ]
    entries = [
        (rng.choice(patterns), rng.choice(ACTIONS), rng.randrange(60), None)
        for _ in range(80)
    ]
    entries += [
        (pattern, action, start + 1, start + 3)
        for pattern, action, start, _ in entries[:30]
    ]
    captures = [
        (rng.choice(patterns) + rng.choice(["", "/x", "/y"]), rng.randrange(60))
        for _ in range(900)
    ]

    def get_expected_action(url, fetch_day):
        matching_patterns = {
            p
            for p in patterns
            if f"{url}/".startswith(f"{p}/") or url.split("/")[0].endswith(f".{p}")
        }
        for pattern in sorted(matching_patterns, key=len, reverse=True):
            history = [
                (d, ACTIONS.index(a), end or 999)
                for p, a, d, end in entries
                if p == pattern and d <= fetch_day
            ]
            if history and max(history)[1] and fetch_day < max(history)[2]:
                return ACTIONS[max(history)[1]]
        return None

    result_df = filter_captures(
        make_captures(spark, captures), make_list_entries(spark, *entries)
    ).orderBy("n")
    assert collect_rows(result_df, "action") == [
        (get_expected_action(*capture),) for capture in captures
    ]


def test_handles_empty_captures_or_list_entries(spark):
    assert collect_rows(
        filter_captures(
            make_captures(spark, [("a.test", 1)]), make_list_entries(spark)
        ),
        "kept",
    ) == [(True,)]
    assert (
        filter_captures(
            make_captures(spark, []),
            make_list_entries(spark, ("a.test", "block", 1, None)),
        ).count()
        == 0
    )
