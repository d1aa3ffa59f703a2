"""Tests for parsing and flattening fetched JSON. The corrupt response bodies are synthetic."""

from __future__ import annotations

import json

import pytest

from starplay.operators.flatten import flatten_path
from starplay.plans.extract import PLAYER_DATASET
from starplay.schemas import PBP_DOCS, ROSTER_DOCS
from starplay.session import ROWS_PER_TASK
from starplay.sources.documents import (
    get_latest_valid_fetches,
    get_latest_fetches_with_plays,
    parse_games,
    get_play_keys,
)
from tests.builders import fetch, make_table_df, game_body, roster_body
from tests.support import assert_rows_equal, get_query_plan

PLAY = {"de": "Jump Ball"}
VALID_BODY = json.dumps(game_body([PLAY]))

VALIDATION_CASES = [
    (VALID_BODY, None),
    (json.dumps(game_body([PLAY]), indent=2) + "\n", None),
    (game_body(None, [], [PLAY]), None),
    (None, "no_body"),
    ("", "invalid_json"),
    (VALID_BODY[:-1], "invalid_json"),
    (VALID_BODY + " trailing", "invalid_json"),
    (f"{VALID_BODY},{VALID_BODY}", "invalid_json"),
    (VALID_BODY.replace('"', "'"), "invalid_json"),
    ("<Error>No such document</Error>", "invalid_json"),
    ("null", "no_game_code"),
    (f"[{VALID_BODY}]", "no_game_code"),
    (VALID_BODY.replace("gcode", "GCODE"), "no_game_code"),
    (game_body([PLAY], code=""), "no_game_code"),
    ({"g": {"gcode": "G1", "pd": [{"pla": [PLAY]}, {"p": 2}]}}, "period_without_pla"),
    ({"g": {"gcode": "G1", "pd": "none"}}, "no_plays"),
    (game_body([], None), "no_plays"),
]


def test_reports_first_validation_error_per_document(spark):
    fetches_df = make_table_df(
        spark,
        PBP_DOCS,
        (fetch(n, body) for n, (body, _) in enumerate(VALIDATION_CASES)),
    )
    expected = [(doc_id, error) for doc_id, (_, error) in enumerate(VALIDATION_CASES)]
    assert_rows_equal(parse_games(fetches_df).select("doc_id", "fault"), expected)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = [-7, 1.5, "12", 2**31, None, [1], {"x": 1}, True]
    plays = [{"locX": value, "tid": 7100000001, "de": ""} for value in values]
    parsed_df = parse_games(
        make_table_df(spark, PBP_DOCS, [fetch(1, game_body(plays))])
    )
    plays_df = flatten_path(
        parsed_df, ["plays"], get_play_keys(["locx", "team_id", "description"])
    )
    assert_rows_equal(
        plays_df, [(-7, "7100000001", "")] + [(None, "7100000001", "")] * 7
    )


def test_flatten_positions_account_for_empty_arrays(spark):
    body = game_body([{"de": "a"}, {"de": "b"}], [], None, [{"de": "c"}])
    parsed_df = parse_games(make_table_df(spark, PBP_DOCS, [fetch(1, body)]))
    plays_df = flatten_path(
        parsed_df, ["periods", "pla"], {"text": "de"}, ["game_code"], ["period", "no"]
    )
    assert_rows_equal(
        plays_df, [("G1", 1, 1, "a"), ("G1", 1, 2, "b"), ("G1", 4, 1, "c")]
    )


def test_latest_valid_fetch_ignores_failed_and_late_arriving_older_fetches(spark):
    fetches = [
        fetch(1, VALID_BODY, 5),
        fetch(2, VALID_BODY, 5),
        fetch(3, VALID_BODY, 1),
        fetch(4, VALID_BODY[:9], 9),
    ]
    latest_df = get_latest_valid_fetches(
        parse_games(make_table_df(spark, PBP_DOCS, fetches)), "game_id"
    )
    assert_rows_equal(latest_df.select("doc_id"), [(2,)])


@pytest.mark.parametrize(
    "counts", [[40] + [1] * 29, [6] * 30], ids=["one game", "every game"]
)
def test_frequent_refetches_are_partially_deduplicated_before_shuffle(spark, counts):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "5000")
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    fetches = [fetch(99, game_body([]), game_id="0")] + [
        fetch(
            100 * game_id + n, game_body([PLAY], code=f"G{n % 2}"), game_id=str(game_id)
        )
        for game_id, count in enumerate(counts)
        for n in range(count)
    ]
    latest_df = get_latest_fetches_with_plays(
        make_table_df(session, PBP_DOCS, fetches), ["description"]
    )
    plan = get_query_plan(latest_df)
    assert (
        plan.index(", Partial") < plan.index(") Exchange")
        and "REPARTITION_BY_NUM" in plan
    )
    expected = [
        (str(game_id), 100 * game_id + count - 1)
        for game_id, count in enumerate(counts)
    ]
    assert_rows_equal(latest_df.select("game_id", "doc_id"), expected)


def test_blank_player_fields_become_null_string_and_missing_fields_stay_null(spark):
    body = roster_body(
        {
            "lastName": "",
            "jersey": "00",
            "isActive": True,
            "draft": {"pickNum": "\xa0 "},
        },
        {"lastName": " Elm ", "jersey": None, "isActive": False},
    )
    fetches_df = make_table_df(spark, ROSTER_DOCS, [fetch(1, body, kind="players")])
    players_df = PLAYER_DATASET.rows(PLAYER_DATASET.parse(fetches_df))
    assert_rows_equal(
        players_df.select("last_name", "jersey", "isactive", "draft_pick_num"),
        [("null", "00", "True", "null"), (" Elm ", None, "False", None)],
    )
