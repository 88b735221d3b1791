"""All hosts and blocklists in this file are synthetic test data."""

import random
from datetime import date, timedelta

import pyarrow as pa

from tests.llm.support import table, with_clashing_columns
from tests.support import parse_utc, collect_sorted_rows
from tillflow.llm.url_filters import flag_blocked_captures, build_validity_intervals
from tillflow.session import overridden_settings

TEXT = pa.string()
ENTRIES_SCHEMA = pa.schema(
    {"list_name": TEXT, "pattern": TEXT, "action": TEXT, "dated": pa.date32()}
)
CAPTURES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": TEXT, "fetched_at": pa.timestamp("us", "UTC")}
)


def day(day_of_month):
    return date(2025, 1, day_of_month)


def collect_blocked_flags(spark, entries, captures):
    captures_df = table(
        spark,
        CAPTURES_SCHEMA,
        [(i, url, parse_utc(time)) for i, (url, time) in enumerate(captures)],
    )
    flagged_df = flag_blocked_captures(
        *map(
            with_clashing_columns, (captures_df, table(spark, ENTRIES_SCHEMA, entries))
        )
    )
    return [
        is_blocked
        for _, is_blocked in collect_sorted_rows(flagged_df, "page_id", "blocked")
    ]


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("remove", 1),
        ("block", 2),
        ("block", 2),
        ("BLOCK", 3),
        ("remove", 5),
        ("allow", 7),
    ]
    history += [("remove", 9), ("block", 9), ("allow", 9), ("ponder", 10), (None, 11)]
    entries = [
        (None, "HTTP://Bad.Example./x/", action, day(n)) for action, n in history
    ]
    entries += [("a", None, "block", day(1)), ("a", "/x", "block", day(1))]
    entries += [("a", "undated.example", "block", None)]
    intervals_df = build_validity_intervals(table(spark, ENTRIES_SCHEMA, entries))
    assert collect_sorted_rows(
        intervals_df, "rule", "valid_from", "valid_to", "action"
    ) == [
        ("bad.example/x", day(2), day(5), "block"),
        ("bad.example/x", day(7), day(9), "allow"),
        ("bad.example/x", day(9), None, "block"),
    ]


def test_validity_intervals_start_and_end_at_utc_midnight(spark):
    entries = [
        ("l", "a.example", "block", day(2)),
        ("l", "a.example", "remove", day(4)),
    ]
    entries += [("l", "b.example", "block", day(9))]
    cases = {
        ("a.example", "2025-01-01 23:59:59.999999"): False,
        ("a.example", "2025-01-02 00:00"): True,
        ("a.example", "2025-01-03 23:59:59.999999"): True,
        ("a.example", "2025-01-04 00:00"): False,
        ("a.example", None): False,
        ("b.example", None): True,
    }
    assert dict(zip(cases, collect_blocked_flags(spark, entries, cases))) == cases


def test_urls_are_normalized_before_matching(spark):
    entries = [
        ("l", rule, "block", day(1))
        for rule in ("bad.example", "ok.example/a+b", "[::1]")
    ]
    cases = {
        " HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z": True,
        "bad.example:80": True,
        "//bad.example?ok.example/": True,
        "http://bad.example\\@ok.example/": True,
        "http://bad.example/" + "x/" * 200_000: True,
        "http://[::1]:80/": True,
        "http://ok.example//%61+b/c": True,
        "http://ok.example/a+b/100%": True,
        "http://ok.example/a+bc": False,
        "http://ok.example/?to=http://me@bad.example": False,
        "http://bad.example@ok.example/": False,
        "http://notbad.example/": False,
        "http://bad.example.org/": False,
        "": False,
        "://": False,
        None: False,
    }
    actual = collect_blocked_flags(
        spark, entries, [(url, "2025-02-01 00:00") for url in cases]
    )
    assert dict(zip(cases, actual)) == cases


def test_random_histories_match_changelog_replay_with_broadcast_disabled(spark):
    rng = random.Random(1)
    actions = ["remove", "allow", "block"]
    host_paths = [
        (h, p)
        for h in ("example", "a.example", "w.a.example")
        for p in ("", "/x", "/x/y")
    ]
    changelog = [
        (
            day(rng.randint(1, 28)),
            rng.choice([0, 0, 0, 1, 2]),
            rng.choice("pq"),
            host_path,
        )
        for host_path in host_paths * 7
    ]
    captures = [(host_path, day(n)) for host_path in host_paths for n in range(1, 30)]

    def is_blocked_as_of(host, path, fetch_date):
        state = {
            (name, rule): actions[i]
            for entry_date, i, name, rule in sorted(changelog)
            if entry_date <= fetch_date
        }
        matching_rules = [
            (len(rule[0]), len(rule[1]), action)
            for (_, rule), action in state.items()
            if action != "remove"
            and host.endswith(rule[0])
            and path.startswith(rule[1])
        ]
        return bool(matching_rules) and max(matching_rules)[2] == "block"

    entries = [
        (name, "".join(host_path), actions[i], entry_date)
        for entry_date, i, name, host_path in changelog
    ]
    urls = [
        ("".join(host_path), parse_utc(str(fetch_date)) + timedelta(hours=20))
        for host_path, fetch_date in captures
    ]
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_blocked_flags(spark, entries, urls)
    assert actual == [
        is_blocked_as_of(*host_path, fetch_date) for host_path, fetch_date in captures
    ]
    assert 0.2 < sum(actual) / len(actual) < 0.8


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    captures_df = table(
        spark,
        CAPTURES_SCHEMA,
        [(1, "a.example", None)] * 3 + [(None, "a.example", None)],
    )
    entries_df = table(
        spark, ENTRIES_SCHEMA, [(name, "a.example", "block", day(1)) for name in "pqq"]
    )
    flagged_df = flag_blocked_captures(captures_df, entries_df)
    assert collect_sorted_rows(flagged_df, "page_id", "blocked", "list_name") == [
        (None, True, "q"),
        (1, True, "q"),
    ]
    assert (
        collect_sorted_rows(
            flag_blocked_captures(captures_df, entries_df.limit(0)), "blocked"
        )
        == [(False,)] * 2
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).collect() == []
