"""Tests for the feed data quality audits. The invalid plays are synthetic."""

from __future__ import annotations

from starplay.quality.consistency import find_conflicting_shots, find_sequence_errors
from starplay.quality.feed import measure_delays
from starplay.schemas import PBP_DOCS, PLAY_BY_PLAY, SCHEDULE_DOCS
from starplay.sources.tables import read_table
from tests.builders import (
    MISSED_TWO,
    MADE_THREE,
    MADE_TWO,
    fetch,
    make_table_df,
    game_body,
    with_primary_keys,
    play,
    schedule_body,
)
from tests.support import assert_rows_equal, sample_data_dir


def test_sequence_audit_checks_event_numbers_and_scores_per_game_and_clock_per_period(
    spark,
):
    def score(home: int | None, visitor: int | None) -> dict:
        return {"hs": home, "vs": visitor}

    games = {
        "sound": [
            [{"evt": 1, "cl": "00:01", "hs": 0}],
            [{"evt": 2, "cl": "12:00", "hs": 3}],
        ],
        "across periods": [[score(30, 20)], [score(10, 5)], [score(60, 55)]],
        "across nulls": [
            [score(8, 8), score(None, None), score(6, None), {}, score(None, 12)]
        ],
        "swapped sides": [[score(20, 10), score(10, 20)]],
        "number": [[{"evt": 7}, {}], [{"evt": 7}]],
        "clock": [[{"cl": "05:00"}, {"cl": "?"}, {"cl": "06:00"}]],
    }
    fetches = [
        fetch(n, game_body(*games[game_id]), game_id=game_id)
        for n, game_id in enumerate(games)
    ]
    assert_rows_equal(
        find_sequence_errors(make_table_df(spark, PBP_DOCS, fetches)).drop(
            "doc_id", "plays"
        ),
        [
            ("across periods", 0, 0, 1, 1),
            ("across nulls", 0, 0, 1, 1),
            ("swapped sides", 0, 0, 1, 1),
            ("number", 1, 0, 0, 0),
            ("clock", 0, 1, 0, 0),
        ],
    )


def test_finds_all_sample_games_with_score_errors(spark):
    errors_df = find_sequence_errors(
        read_table(spark, sample_data_dir("sf0.1"), PBP_DOCS)
    )
    assert errors_df.filter("score_drops + score_leaps > 0").count() == 13


def test_reports_first_matching_conflict_per_shot(spark):
    shots = [
        (MADE_TWO, "1", 100, None),
        (MADE_THREE, "1", 210, None),
        ("Ash Rebound", "4", None, None),
        ("Ash Jump Shot: Made", "1", 100, "wording"),
        (None, "2", 100, "wording"),
        (MADE_TWO, None, 99_999, "code"),
        (MISSED_TWO, "1", 100, "outcome"),
        (MISSED_TWO, "2", None, "location"),
        (MADE_THREE, "1", 209, "range"),
        (MADE_TWO, "1", 248, "range"),
    ]
    plays = with_primary_keys(
        play(text, event_type=code, locy=y) for text, code, y, _ in shots
    )
    conflicts_df = find_conflicting_shots(
        make_table_df(spark, PLAY_BY_PLAY, plays)
    ).select("pk_id", "conflict")
    assert_rows_equal(
        conflicts_df, [(key, shot[3]) for key, shot in enumerate(shots) if shot[3]]
    )


def test_game_is_on_time_if_game_end_is_fetched_by_7am_next_day(spark):
    dates = dict.fromkeys(["prompt", "late", "unfinished"], "2020-01-01") | {
        "undated": "TBD"
    }
    schedule = schedule_body(
        [{"gid": game_id, "gdte": date} for game_id, date in dates.items()]
    )
    end_fetch_hours = [("prompt", 31), ("prompt", 90), ("late", 32), ("undated", 1)]
    fetches = [
        fetch(hour, game_body([{"de": "Game End"}]), game_id=game_id)
        for game_id, hour in end_fetch_hours
    ]
    fetches += [
        fetch(n, game_body([{"de": MADE_TWO}]), game_id=game_id)
        for n, game_id in enumerate(dates, 2)
    ]
    delays_df = measure_delays(
        make_table_df(spark, SCHEDULE_DOCS, [fetch(0, schedule)]),
        make_table_df(spark, PBP_DOCS, fetches),
    )
    assert_rows_equal(delays_df, [("north", 2019, 3, 2, 1, 31.5, 32.0)])
