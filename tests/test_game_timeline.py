"""Tests for lineups, possessions and player ratings, using scripted games as ground truth."""

from __future__ import annotations

import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import SparkSession

from starplay.catalog import Job
from starplay.models.ratings import PRIOR_MINUTES, adjusted_plus_minus
from starplay.reports.lineups import find_spells, lineup_plus_minus, player_on_off
from starplay.reports.possessions import possession_ratings
from starplay.schemas import PBP_DOCS
from starplay.session import ROWS_PER_TASK
from tests.builders import (
    MADE_THREE,
    MADE_TWO,
    fetch,
    make_table_df,
    game_body,
    write_table,
)
from tests.scripted_games import ScriptedGame
from tests.support import assert_rows_equal

_RNG = random.Random(11)
GAMES = [
    ScriptedGame(home, visitor, _RNG) for home, visitor in ["12", "21", "13", "32"]
]
PLAY_STATES = [state for game in GAMES for state in game.moments]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a partial, a complete and then a failed fetch per game, plus a game with only one team."""
    fetches = [
        fetch(100, game_body([{"de": MADE_TWO, "etype": 1, "tid": 1, "pid": 10}, None]))
    ]
    for game_id, game in enumerate(GAMES):
        bodies = [game_body(game.periods[0]), game.body, None]
        fetches += [
            fetch(3 * game_id + n, body, game_id=str(game_id))
            for n, body in enumerate(bodies)
        ]
    input_dir = tmp_path_factory.mktemp("scripted")
    write_table(input_dir, PBP_DOCS, fetches)
    return input_dir


@pytest.fixture(scope="module")
def many_games(spark, tmp_path_factory):
    """Write several games per core and return the input directory and game count."""
    num_games = len(GAMES) * max(spark.sparkContext.defaultParallelism, 10)
    fetches = (
        fetch(n, GAMES[n % len(GAMES)].body, game_id=str(n)) for n in range(num_games)
    )
    input_dir = tmp_path_factory.mktemp("many")
    write_table(input_dir, PBP_DOCS, fetches)
    return input_dir, num_games


def run_with_small_partitions(
    spark: SparkSession, job: Job, input_dir: str
) -> tuple[list, int]:
    """Run a job with partitions sized for one game; return its rows and maximum tasks per stage."""
    session = spark.newSession()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    session.conf.set(ROWS_PER_TASK, "400")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = job(session, input_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)


def lineup_totals() -> dict[tuple, Counter]:
    totals = defaultdict(Counter)
    for state in PLAY_STATES:
        for team, lineup in state.lineups.items():
            scored = state.points[team]
            allowed = sum(state.points.values()) - scored
            totals[team, lineup].update(
                seconds=state.seconds, scored=scored, allowed=allowed
            )
    return {key: stats for key, stats in totals.items() if stats.total()}


def margin_per_48(stats: Counter) -> float | None:
    margin = stats["scored"] - stats["allowed"]
    return 48 * 60 * margin / stats["seconds"] if stats["seconds"] else None


def test_lineup_stats_match_scripted_games(spark, data_dir):
    expected = [
        (
            2019,
            team,
            list(lineup),
            stats["seconds"] / 60,
            stats["scored"],
            stats["allowed"],
            margin_per_48(stats),
        )
        for (team, lineup), stats in lineup_totals().items()
    ]
    assert_rows_equal(
        lineup_plus_minus(spark, data_dir).drop("spells", "plus_minus"), expected
    )


def test_on_and_off_court_margins(large, data_dir):
    totals, expected = lineup_totals(), []
    for team, player in {
        (team, player) for team, lineup in totals for player in lineup
    }:
        on, off = Counter(), Counter()
        for (lineup_team, lineup), stats in totals.items():
            if lineup_team == team:
                (on if player in lineup else off).update(stats)
        metrics = (
            on["seconds"] / 60,
            off["seconds"] / 60,
            margin_per_48(on),
            margin_per_48(off),
        )
        expected.append((2019, team, player, *metrics))
    assert_rows_equal(player_on_off(large, data_dir).drop("swing_per_48"), expected)


def test_possession_ratings_match_scripted_games(spark, data_dir):
    totals = defaultdict(Counter)
    for game in GAMES:
        for team, opponent in [(game.home, game.visitor), (game.visitor, game.home)]:
            totals[team].update(
                own=game.possessions[team], other=game.possessions[opponent], minutes=36
            )
            totals[team].update(scored=game.score[team], allowed=game.score[opponent])
    expected = [
        (
            team_id,
            stats["own"],
            24 * (stats["own"] + stats["other"]) / stats["minutes"],
            100 * stats["scored"] / stats["own"],
            100 * stats["allowed"] / stats["other"],
        )
        for team_id, stats in totals.items()
    ]
    columns = ["team_id", "possessions", "pace", "offensive_rating", "defensive_rating"]
    assert_rows_equal(possession_ratings(spark, data_dir).select(columns), expected)


def test_adjusted_plus_minus_matches_closed_form_ridge_solution(spark, data_dir):
    players = sorted({player for _, lineup in lineup_totals() for player in lineup})
    gram = np.eye(len(players)) * PRIOR_MINUTES / 48
    rhs = np.zeros(len(players))
    for state in PLAY_STATES:
        (team_a, lineup_a), (team_b, lineup_b) = state.lineups.items()
        signs = np.array(
            [(player in lineup_a) - (player in lineup_b) for player in players]
        )
        gram += np.outer(signs, signs) * state.seconds / (48 * 60)
        rhs += signs * (state.points[team_a] - state.points[team_b])
    ratings_df = adjusted_plus_minus(spark, data_dir).select(
        "player_id", "adjusted_per_48"
    )
    expected = dict(zip(players, np.linalg.solve(gram, rhs)))
    assert dict(ratings_df.collect()) == pytest.approx(expected, abs=1e-3)


def test_counts_points_without_scoreboard_or_full_lineups(spark):
    plays = [
        {"cl": "12:00", "de": "Start Period"},
        {"cl": "soon", "de": MADE_THREE, "tid": 1, "pid": 10},
        None,
        {"cl": "11:30", "de": MADE_TWO, "tid": 2, "pid": None},
    ]
    stints_df = find_spells(
        make_table_df(spark, PBP_DOCS, [fetch(1, game_body(plays, None, []))])
    )
    actual_df = stints_df.select(
        "seconds", "points_a", "points_b", "lineup_a", "lineup_b"
    )
    assert_rows_equal(actual_df, [(30, 3, 2, None, None)])


def test_sample_games_produce_plausible_metrics(spark, sample_dir):
    lineups = lineup_plus_minus(spark, sample_dir).collect()
    known_lineup_minutes = sum(row.minutes for row in lineups if row.lineup)
    assert known_lineup_minutes > 0.9 * sum(row.minutes for row in lineups)
    assert sum(row.plus_minus for row in lineups) == 0
    for team in possession_ratings(spark, sample_dir).filter("minutes >= 48").collect():
        assert 80 < team.pace < 125
        assert abs(team.possessions - team.opponent_possessions) <= 5 * team.games


def test_adjusted_plus_minus_parallelism_scales_with_game_count(spark, many_games):
    input_dir, num_games = many_games
    rows, max_tasks = run_with_small_partitions(spark, adjusted_plus_minus, input_dir)
    assert max_tasks >= num_games
    baseline_df = adjusted_plus_minus(spark, input_dir).select(
        "player_id", "adjusted_per_48"
    )
    ratings = {row.player_id: row.adjusted_per_48 for row in rows}
    assert ratings == pytest.approx(dict(baseline_df.collect()))


def test_lineup_plus_minus_parallelism_scales_with_game_count(spark, many_games):
    input_dir, num_games = many_games
    rows, max_tasks = run_with_small_partitions(spark, lineup_plus_minus, input_dir)
    assert max_tasks >= num_games
    copies = num_games // len(GAMES)
    expected = [
        (
            team,
            list(lineup),
            copies * stats["seconds"] / 60,
            copies * (stats["scored"] - stats["allowed"]),
        )
        for (team, lineup), stats in lineup_totals().items()
    ]
    assert_rows_equal(
        [(row.team_id, row.lineup, row.minutes, row.plus_minus) for row in rows],
        expected,
    )


@pytest.mark.parametrize("job", [player_on_off, possession_ratings])
def test_season_report_parallelism_scales_with_game_count(spark, many_games, job):
    input_dir, num_games = many_games
    rows, max_tasks = run_with_small_partitions(spark, job, input_dir)
    assert max_tasks >= num_games
    assert_rows_equal(rows, job(spark, input_dir))
