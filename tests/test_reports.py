"""Example-based tests for the business rules in the dashboard, leaderboards and game reports."""

from __future__ import annotations

import pytest

from starplay.plans.derived import flatten_star, link_names
from starplay.quality.checks import run_data_tests
from starplay.reports import dashboard, games, leaders, previews, shooting
from starplay.schemas import GAME_SCHEDULE, PLAY_BY_PLAY, PLAYERS, TEAMS
from tests.builders import (
    FREE_THROW,
    MISSED_TWO,
    MADE_THREE,
    MADE_TWO,
    day,
    make_table_df,
    with_primary_keys,
    play,
)
from tests.support import assert_rows_equal

ASH = {"player_id": "p1", "first_name": "Ash", "last_name": "Elm", "position": "G"}
SAME_NAME_PLAYER = ASH | {"player_id": "p2", "position": "C"}
PLAYER_WITHOUT_LAST_NAME = {"player_id": "p3", "first_name": "Ash Elm"}


def make_fact_df(spark, plays):
    return make_table_df(spark, PLAY_BY_PLAY, with_primary_keys(plays))


def test_profile_lists_each_franchise_in_player_plays(spark):
    franchise_flags = {"t1": True, "t2": True, "guest": False, "unsure": None}
    teams_df = make_table_df(
        spark,
        TEAMS,
        ({"team_id": t, "isnbafranchise": f} for t, f in franchise_flags.items()),
    )
    plays = [play(team_id=team) for team in [*franchise_flags, "t1", "unlisted"]]
    plays += [play(player_id="p2"), play(player_id="p3")]
    players_df = dashboard.filter_players_by_name(
        make_table_df(
            spark, PLAYERS, [ASH, SAME_NAME_PLAYER, PLAYER_WITHOUT_LAST_NAME]
        ),
        "Ash Elm",
    )
    profile_df = dashboard.look_up_profile(
        make_fact_df(spark, plays), players_df, teams_df
    )
    actual = [
        (row.player_id, row.team_id, row.position) for row in profile_df.collect()
    ]
    assert actual == [("p1", "t1", "G"), ("p1", "t2", "G"), ("p2", "t1", "C")]


@pytest.mark.parametrize("player_id, january", [(None, 1 / 3), ("p1", 1 / 2)])
def test_monthly_splits_combine_same_name_players_unless_id_is_given(
    spark, player_id, january
):
    descriptions = [
        MADE_TWO,
        MISSED_TWO,
        "Ash Jump Shot: Made",
        FREE_THROW,
        f"{FREE_THROW} Missed",
    ]
    plays = [
        *map(play, descriptions),
        play(MISSED_TWO, player_id="p2"),
        play(None, game_date=day(-20)),
    ]
    players_df = dashboard.filter_players_by_name(
        make_table_df(spark, PLAYERS, [ASH, SAME_NAME_PLAYER]), "Ash Elm", player_id
    )
    assert dashboard.look_up_splits(
        make_fact_df(spark, plays), players_df
    ).collect() == [
        (12, "December", 2015, None, None, None),
        (1, "January", 2016, january, None, 0.5),
    ]


def test_leaderboards_break_ties_by_other_metric_then_player_id(spark):
    missed_three = "Ash 3pt Shot: Missed"
    shots = {
        "p1": [MADE_THREE],
        "p2": [MADE_THREE, missed_three],
        "p3": [missed_three] * 3,
        "p10": [MADE_THREE, missed_three],
    }
    plays = [
        play(text, player_id=player_id)
        for player_id, descriptions in shots.items()
        for text in descriptions
    ]
    plays += [play(MADE_THREE, player_id=missing_id) for missing_id in ("0", None) * 5]
    ranked_df = leaders.rank_shooters(
        make_fact_df(spark, plays), make_table_df(spark, PLAYERS, [ASH] * 2), "3pt", 3
    )
    ranked_ids = [
        row.player_id for row in ranked_df.orderBy("ranking", "place").collect()
    ]
    assert ranked_ids == ["p3", "p10", "p2", "p10", "p2", "p1"]


def test_distance_band_boundaries(spark):
    bands = {74: None, 75: 10, 125: 10, 126: 15, 174: 15, 175: 20, 225: 20, 226: None}
    bands |= {-(2**31): None, None: None}
    shots_df = make_fact_df(spark, [play(locy=distance) for distance in bands])
    assert_rows_equal(shots_df.select("locy", leaders.distance_band()), bands.items())


@pytest.mark.parametrize("count, passed", [(10, False), (11, True)])
def test_data_tests_ignore_null_keys_and_require_more_than_ten_plays(
    spark, count, passed
):
    null_key_dfs = (
        make_table_df(spark, table, [{}, {}])
        for table in (GAME_SCHEDULE, PLAYERS, TEAMS)
    )
    report_df = run_data_tests(make_fact_df(spark, [play()] * count), *null_key_dfs)
    expected = [(test_no, 0, True, True) for test_no in (1, 2, 3)] + [
        (4, count, passed, True)
    ]
    assert_rows_equal(report_df.drop("table_name"), expected)


def test_tied_score_does_not_count_as_lead_change(large):
    # Running score: 2-0, 2-2, 5-2, 5-4, 5-7, 5-8
    scoring_plays = [
        ("a", MADE_TWO),
        ("b", MADE_TWO),
        ("a", MADE_THREE),
        ("b", MADE_TWO),
        ("b", MADE_THREE),
        ("b", FREE_THROW),
    ]
    flow_df = games.compute_game_flow(
        make_fact_df(large, [play(text, team_id=team) for team, text in scoring_plays])
    )
    assert_rows_equal(flow_df.drop("game_code", "game_date"), [(1, 3, 6, 3)])


def test_dashboard_results_are_limited_to_first_500_rows(spark):
    team_ids = [f"t{i:03d}" for i in range(501)]
    plays_df = make_fact_df(
        spark,
        [play(team_id=team, game_date=day(31 * n)) for n, team in enumerate(team_ids)],
    )
    teams_df = make_table_df(
        spark, TEAMS, ({"team_id": team, "isnbafranchise": True} for team in team_ids)
    )
    players_df = make_table_df(spark, PLAYERS, [ASH])
    profiles = dashboard.look_up_profile(plays_df, players_df, teams_df).collect()
    assert [row.team_id for row in profiles] == team_ids[:500]
    months = [
        (r.game_year, r.month_num)
        for r in dashboard.look_up_splits(plays_df, players_df).collect()
    ]
    assert months == [(day(31 * n).year, day(31 * n).month) for n in range(500)]


def test_shot_value_is_grouped_by_distance_in_whole_feet(spark):
    shots = [
        (MADE_TWO, 30, 40),
        (MISSED_TWO, 0, 59),
        (MADE_TWO, 0, 60),
        (MADE_THREE, 0, 240),
        (MADE_THREE, 0, 99_999),
    ]
    shots += [("Ash 3pt Shot: Missed", 0, 249)] * 3 + [(FREE_THROW, 0, 50)]
    result = shooting.compute_shot_value_by_distance(
        make_fact_df(spark, [play(t, locx=x, locy=y) for t, x, y in shots])
    )
    expected = [(5, 2, 0.5, 1.0), (6, 1, 1.0, 2.0), (24, 4, 0.25, 0.75)]
    assert_rows_equal(result, [(2015, *row) for row in expected])


@pytest.fixture
def rivalry(spark):
    """Return scores where team a wins by 2 and 4, ties, then loses by 2 (rest days: 0, 1, 7)."""
    baskets_by_day = {0: "aab", 1: "aaab", 3: "ab", 11: "abb"}
    plays = [
        play(game_code=f"G{day_offset}", game_date=day(day_offset), team_id=team)
        for day_offset, teams in baskets_by_day.items()
        for team in teams
    ]
    return games.compute_game_scores(make_fact_df(spark, plays))


def test_head_to_head_record_does_not_count_ties_as_wins(rivalry):
    assert_rows_equal(
        previews.build_head_to_head_records(rivalry),
        [("a", "b", 4, 2, 1, 1.0, day(11), "b")],
    )


def test_tied_game_ends_streak(rivalry):
    expected = [(2015, "a", 4, 2, 1, "lost", 1), (2015, "b", 4, 1, 2, "won", 1)]
    assert_rows_equal(previews.find_result_streaks(rivalry), expected)


def test_rest_days_are_computed_per_team(spark, rivalry):
    # Add team c's first game, which team b wins by 4 after one rest day.
    extra_plays = [
        play(game_code="extra", game_date=day(5), team_id=team) for team in "bbbc"
    ]
    result = previews.aggregate_results_by_rest_days(
        rivalry.union(games.compute_game_scores(make_fact_df(spark, extra_plays)))
    )
    expected = [(0, 2, 0.5, 0.0), (1, 3, 1 / 3, 4 / 3), (3, 2, 0.5, 0.0)]
    assert_rows_equal(result, [(2015, *row) for row in expected])


def test_dimension_joins_do_not_drop_or_duplicate_plays(spark):
    plays_df = make_fact_df(
        spark,
        [play(MADE_THREE), play(f"{FREE_THROW} Missed", player_id="p3"), play(None)],
    )
    players_df = make_table_df(
        spark, PLAYERS, [ASH, ASH | {"position": "C"}, PLAYER_WITHOUT_LAST_NAME]
    )
    flattened_df = flatten_star(
        plays_df,
        make_table_df(spark, GAME_SCHEDULE, []),
        players_df,
        make_table_df(spark, TEAMS, []),
    )
    assert_rows_equal(
        flattened_df.select("player_name", "position", "shot_kind", "made"),
        [
            ("Ash Elm", "G", "3pt", True),
            (None, None, "free_throw", False),
            ("Ash Elm", "G", None, None),
        ],
    )


def test_link_names_matches_within_same_game_and_expected_team(spark):
    descriptions = [
        f"{MADE_TWO} Assist:  Elm (1 AST)",
        f"{MISSED_TWO} Block: Elm (1 BLK)",
        "Elm replaced by Oak",
    ]
    player_teams = {"mate": "t1", "rival": "t2", "twin": "t2"}
    plays = [
        *map(play, descriptions),
        *(
            play(player_id=player_id, team_id=t)
            for player_id, t in player_teams.items()
        ),
    ]
    plays += [play(player_id="absent", game_code="G2"), play("Assist: Elm")]
    players = [
        ASH | {"player_id": player_id}
        for player_id in ("p1", "absent", *player_teams, "mate")
    ]
    assert_rows_equal(
        link_names(make_fact_df(spark, plays), make_table_df(spark, PLAYERS, players)),
        [
            (0, "assist", "Elm", 1, "mate"),
            (1, "block", "Elm", 2, None),
            (2, "substitute", "Oak", 0, None),
        ],
    )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_link_names_handles_missing_and_duplicate_values(request, session):
    session = request.getfixturevalue(session)
    assist = "Assist: Elm (1 AST)"
    block = "Block: Elm (1 BLK)"
    cases = [
        (play(assist), [("assist", 1, "mate")]),
        (play(f"{assist} {block}"), [("assist", 1, "mate"), ("block", 1, "rival")]),
        (play(block, team_id="t2"), [("block", 2, None)]),
        (play(assist, player_id="mate"), [("assist", 0, None)]),
        (play(assist, player_id=None), [("assist", 1, "mate")]),
        (play(block, team_id=None), [("block", 0, None)]),
        (play(block, team_id="0"), [("block", 0, None)]),
        (play(assist, game_code=None), [("assist", 0, None)]),
        (play(assist, game_date=None), [("assist", 0, None)]),
        *((play(text), []) for text in (None, "", "replaced by  ")),
    ]
    player_teams = [
        ("mate", "t1"),
        ("rival", "t2"),
        ("rival", "t3"),
        ("0", "t1"),
        (None, "t1"),
    ]
    player_teams += [("free", "0"), ("free", None)]
    candidate_plays = [
        play(player_id=player_id, team_id=team) for player_id, team in player_teams
    ]
    candidate_plays += [
        play(player_id="mate", game_code=None),
        play(player_id="mate", game_date=None),
    ]
    plays_df = make_table_df(
        session,
        PLAY_BY_PLAY,
        with_primary_keys([row for row, _ in cases] + candidate_plays) * 2,
    )
    players = [ASH | {"player_id": player_id} for player_id, _ in player_teams]
    players += [{"player_id": "mate", "last_name": name} for name in (None, "", "Oak")]
    expected = [
        (pk_id, role, "Elm", *link)
        for pk_id, (_, links) in enumerate(cases)
        for role, *link in links
    ]
    assert_rows_equal(
        link_names(plays_df, make_table_df(session, PLAYERS, players)), expected * 2
    )
