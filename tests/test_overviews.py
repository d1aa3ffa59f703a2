"""Test approximate aggregates and sampling against exact results on the same synthetic plays."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from starplay.reports import overviews
from starplay.schemas import PLAY_BY_PLAY
from tests.builders import (
    MISSED_TWO,
    MADE_TWO,
    day,
    make_table_df,
    with_primary_keys,
    play,
    write_table,
)
from tests.support import assert_rows_equal, to_sorted_tuples

_RNG = random.Random(8)
PLAYS = with_primary_keys(
    play(
        _RNG.choice([MADE_TWO, MISSED_TWO, MISSED_TWO, "Rebound", None]),
        game_code=_RNG.choice(["", f"G{_RNG.randrange(9_000)}"]),
        game_date=day(_RNG.choice([-20, 0, 30, 300])),
        player_id=_RNG.choice(["0", "", None, *[str(_RNG.randrange(1, 30_000))] * 5]),
        team_id=_RNG.choices(["hot", "usual", "rare", "0", None], [60, 30, 0.2, 5, 5])[
            0
        ],
        locx=_RNG.choice([None, 251, *[_RNG.randint(-250, 250)] * 8]),
        locy=_RNG.randint(-60, 300),
    )
    for _ in range(40_000)
)
SHOTS = [
    row
    for row in PLAYS
    if row["description"] in (MADE_TWO, MISSED_TWO)
    and row["team_id"] not in ("0", None)
    and row["locx"] not in (None, 251)
    and row["locy"] >= -50
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("plays")
    for part in range(4):
        write_table(base_dir, PLAY_BY_PLAY, PLAYS[part::4])
    return base_dir


def test_approx_distinct_counts_are_within_tolerance_for_each_period(spark, data_dir):
    plays_by_period = defaultdict(list)
    for row in PLAYS:
        for period in (f"{row['game_date']:%Y-%m}", f"{row['game_date']:%Y}", "all"):
            plays_by_period[period].append(row)
    estimates = overviews.approx_active_players(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(period, len(rows)) for period, rows in plays_by_period.items()],
    )
    for period, _, player_count, game_count in estimates:
        distinct_players = {row["player_id"] for row in plays_by_period[period]} - {
            "0",
            None,
        }
        assert player_count == pytest.approx(len(distinct_players), rel=0.02)
        assert game_count == pytest.approx(
            len({row["game_code"] for row in plays_by_period[period]}), rel=0.02
        )


def test_player_count_is_zero_for_month_without_players(spark):
    counts_df = overviews.estimate_distinct_counts(
        make_table_df(spark, PLAY_BY_PLAY, [play(player_id=None)])
    )
    assert_rows_equal(
        counts_df, [(period, 1, 0, 1) for period in ("2016-01", "2016", "all")]
    )


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    distances = defaultdict(list)
    for row in SHOTS:
        season = 2016 if row["game_date"] == day(300) else 2015
        distances[season, row["team_id"]].append(
            math.hypot(row["locx"], row["locy"]) / 10
        )
    estimates = overviews.approx_shot_distance_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.shots for row in estimates} == {
        k: len(v) for k, v in distances.items()
    }
    for season, team, shot_count, *quartiles in estimates:
        for quantile, feet in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                sum(d < feet - 1e-9 for d in distances[season, team])
                <= (quantile + 0.01) * shot_count
            )
            assert (
                sum(d <= feet + 1e-9 for d in distances[season, team])
                >= (quantile - 0.01) * shot_count
            )


def test_shot_sample_is_correctly_sized_unbiased_and_deterministic(spark, data_dir):
    sample = overviews.shot_chart_sample(spark, data_dir).collect()
    columns = ["pk_id", "team_id", "locx", "locy"]
    population = {
        (*(shot[name] for name in columns), shot["description"] == MADE_TWO)
        for shot in SHOTS
    }
    assert len(set(sample)) == len(sample) and set(sample) <= population
    shots_per_team = Counter(shot["team_id"] for shot in SHOTS)
    assert shots_per_team["rare"] < 200
    assert Counter(row.team_id for row in sample) == {
        t: min(n, 200) for t, n in shots_per_team.items()
    }
    for fraction, predicate in [
        (1 / 3, lambda row: row.made),
        (1 / 2, lambda row: row.pk_id < 20_000),
    ]:
        assert abs(
            sum(map(predicate, sample)) - fraction * len(sample)
        ) < 2 * math.sqrt(len(sample))

    reversed_df = make_table_df(spark, PLAY_BY_PLAY, reversed(PLAYS))
    assert_rows_equal(overviews.sample_shots(reversed_df), sample)
    assert to_sorted_tuples(
        overviews.sample_shots(reversed_df, seed=1)
    ) != to_sorted_tuples(sample)
