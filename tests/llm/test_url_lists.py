"""Tests for point-in-time URL lists using worked examples and change log replay. All sites are fictional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starplay.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.builders import make_df
from tests.support import assert_rows_equal


def day(day_offset: int | None) -> datetime | None:
    return None if day_offset is None else datetime(2024, 1, 1) + timedelta(day_offset)


def make_change_log_df(spark, changes):
    rows = [(*change[:3], day(change[3])) for change in changes]
    string_columns = dict.fromkeys(["list_name", "entry", "action"], "string")
    return make_df(spark, rows, **string_columns, effective_at="timestamp_ntz")


def make_captures_df(spark, captures):
    rows = [(url, day(day_offset)) for url, day_offset in captures]
    df = make_df(spark, rows, url="string", fetched_at="timestamp_ntz").repartition(3)
    return df.withColumns(
        dict.fromkeys(["entry", "fetch", "row", "blocked"], F.lit("extra"))
    )


def test_builds_validity_intervals_from_change_log(spark):
    changes = [("a", "X.example/", "block", 1), ("a", "x.example", "remove", 5)] * 2
    changes += [("a", "x.example", "remove", 8), ("a", "http://x.example", "allow", 8)]
    changes += [
        (None, "y", "block", 1),
        ("a", None, "block", 1),
        ("a", "/path", "block", 1),
    ]
    changes += [("a", "y", "ban", 1), ("a", "y", None, 1), ("a", "y", "block", None)]
    assert_rows_equal(
        build_validity_intervals(make_change_log_df(spark, changes)).select(
            "entry", "action", "valid_from", "valid_to"
        ),
        [
            ("x.example", "block", day(1), day(5)),
            ("x.example", "remove", day(5), day(8)),
            ("x.example", "allow", day(8), None),
        ],
    )


def test_flags_captures_using_entries_valid_at_fetch_time(spark):
    changes = [
        ("sites", "bad.example", "block", 10),
        ("sites", "bad.example", "remove", 20),
        ("sites", "bad.example", "block", 30),
        ("sites", "bad.example/Wiki", "allow", 12),
        ("pages", "bad.example/Wiki/x", "block", 14),
        ("pages", "[::1]", "block", 0),
    ]
    cases = {
        ("http://bad.example", 9): False,
        ("http://bad.example", 10): True,
        ("http://bad.example", 20): False,
        ("http://bad.example", None): True,
        (" HTTPS://me@WWW.Bad.Example.:8080//a?b#c", 19): True,
        ("bad.example" + "/deep" * 50_000, 15): True,
        ("http://" + "sub." * 50_000 + "bad.example", 15): True,
        ("http://notbad.example", 15): False,
        ("http://bad.example.org", 15): False,
        ("http://bad.example@good.example/bad.example?u=@bad.example", 15): False,
        ("http://bad.example/Wiki/x", 11): True,
        ("http://bad.example/Wiki/x", 13): False,
        ("http://bad.example/Wiki/x", 15): True,
        ("http://bad.example/Wikis", 13): True,
        ("http://bad.example/wiki", 13): True,
        ("http://[::1]:80/", 1): True,
        ("", 15): False,
        (None, 15): False,
        (None, None): False,
    }
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [*cases] * 2), make_change_log_df(spark, changes)
    )
    expected = [
        (url, day(day_offset), blocked, "extra")
        for (url, day_offset), blocked in cases.items()
    ]
    assert_rows_equal(
        flagged_df.select("url", "fetched_at", "blocked", "entry"), expected * 2
    )
    assert flagged_df.filter(F.size("rulings") == 2).first().rulings == [
        ("pages", "bad.example/Wiki/x", "block", day(14), None),
        ("sites", "bad.example/Wiki", "allow", day(12), None),
    ]


def test_hot_site_with_long_history_matches_change_log_replay(large, monkeypatch):
    monkeypatch.setattr("starplay.llm.url_lists.STARTS_PER_NODE", 3)
    rng = random.Random(1)
    entries = ["hot.example", "hot.example/a", "m.hot.example"]
    changes = [
        ("l", *map(rng.choice, (entries, ACTIONS, range(60)))) for _ in range(90)
    ]
    urls = [f"{host}hot.example/{path}" for host in ("", "m.") for path in "ab"]
    captures = [
        (f"{rng.choice(urls)}/{number}", rng.randrange(60)) for number in range(300)
    ]

    def is_blocked(url: str, fetched_at: int) -> bool:
        sorted_changes = sorted(
            changes, key=lambda change: (change[3], ACTIONS.index(change[2]))
        )
        state = {
            entry: action
            for _, entry, action, effective_at in sorted_changes
            if effective_at <= fetched_at
        }
        active_actions = [
            state[e] for e in entries if e in url and state.get(e, "remove") != "remove"
        ]
        return active_actions[-1:] == ["block"]

    flagged_df = flag_blocked_captures(
        make_captures_df(large, captures), make_change_log_df(large, changes)
    )
    assert_rows_equal(
        flagged_df.select("url", "blocked"), [(c[0], is_blocked(*c)) for c in captures]
    )


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [("x.example", 1)]), make_change_log_df(spark, [])
    )
    assert_rows_equal(flagged_df.select("blocked", "rulings"), [(False, [])])
    assert flag_blocked_captures(
        make_captures_df(spark, []), make_change_log_df(spark, [("a", "x", "block", 1)])
    ).isEmpty()
