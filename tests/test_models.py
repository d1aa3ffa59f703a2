"""Tests for the ML models on synthetic plays with known patterns and on held-out sample games."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starplay.models.event_types import event_type_repair
from starplay.models.forecasts import ShotModel, game_winner_model, shot_make_model
from starplay.models.shot_selection import (
    SHARE_COLUMNS,
    assign_archetypes,
    shooter_archetypes,
    similar_shooters,
)
from starplay.schemas import PLAY_BY_PLAY
from tests.builders import (
    MISSED_TWO,
    MADE_TWO,
    make_table_df,
    with_primary_keys,
    play,
    make_df,
    write_table,
)
from tests.support import assert_rows_equal, sample_data_dir

EARLY, LATE = date(2016, 8, 31), date(2016, 9, 1)

EDGE_CASE_PLAYS = [
    play(None, game_date=LATE),
    play("ASH JUMP SHOT: MADE", game_date=LATE),
    play(locx=None, game_date=LATE),
    play(locy=99_999, game_date=LATE),
]


def write_fact_table(data_dir, plays):
    write_table(data_dir, PLAY_BY_PLAY, with_primary_keys(plays))
    return data_dir


def log_loss(labels, probabilities) -> float:
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def true_make_probability(shot: dict) -> float:
    skill = {"good": 0.5, "poor": -0.5}.get(shot["player_id"], 0)
    return 1 / (1 + math.exp(shot["locy"] / 120 - 1 - skill))


def random_shots(count: int, **overrides: object) -> list[dict]:
    rng = random.Random(count)
    shooters = ["good", "good", "poor", "poor", "0", None]
    shots = [
        play(locy=rng.randint(0, 300), player_id=rng.choice(shooters)) | overrides
        for _ in range(count)
    ]
    return [
        s
        | {
            "description": (
                MADE_TWO if rng.random() < true_make_probability(s) else MISSED_TWO
            )
        }
        for s in shots
    ]


def test_shot_model_learns_distance_and_skill_without_label_leakage(spark, tmp_path):
    holdout_shots = random_shots(300, game_date=LATE) + random_shots(
        20, game_date=LATE, player_id="new"
    )
    training_shots = random_shots(6_000, game_date=EARLY)
    data_dir = write_fact_table(
        tmp_path / "true", holdout_shots + training_shots + EDGE_CASE_PLAYS
    )
    scored_df = shot_make_model(spark, data_dir, tmp_path / "out")
    rows = scored_df.orderBy("pk_id").collect()
    assert [row[:2] for row in rows] == [
        (n, s["description"] == MADE_TWO) for n, s in enumerate(holdout_shots)
    ]
    assert (
        np.mean(
            [
                abs(row.probability - true_make_probability(s))
                for row, s in zip(rows, holdout_shots)
            ]
        )
        < 0.025
    )

    loaded_model = ShotModel.load(spark, f"{tmp_path}/out/models/shot_make")
    assert_rows_equal(
        loaded_model.score(
            make_table_df(spark, PLAY_BY_PLAY, with_primary_keys(holdout_shots))
        ),
        scored_df,
    )
    all_missed = [shot | {"description": MISSED_TWO} for shot in holdout_shots]
    relabeled_df = shot_make_model(
        spark, write_fact_table(tmp_path / "missed", all_missed + training_shots)
    )
    assert_rows_equal(relabeled_df.drop("made"), scored_df.drop("made"))


@pytest.mark.parametrize("earlier", [[], [play(game_date=EARLY)] * 50])
def test_shot_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, earlier
):
    (row,) = shot_make_model(
        spark, write_fact_table(tmp_path, [*earlier, play(game_date=LATE)])
    ).collect()
    assert 0.499 < row.probability < 1


def league(
    start_date: date, num_days: int, reverse_strength: bool = False
) -> list[dict]:
    """Generate plays for two games a day. By default, higher-numbered teams tend to win."""
    rng, plays = random.Random(num_days), []
    for game_index in range(2 * num_days):
        game = {
            "game_code": str(game_index),
            "game_date": start_date + timedelta(game_index // 2),
        }
        for team in rng.sample(range(6), 2):
            baskets = 1 + rng.randint(0, 3) + (5 - team if reverse_strength else team)
            plays += [play(team_id=f"t{team}", **game)] * baskets
    return plays


def test_winner_model_predicts_stronger_team_using_only_prior_days(large, tmp_path):
    last_day = LATE + timedelta(50)
    edge_case_games = [
        *(
            play(game_code="level", game_date=LATE, team_id=team)
            for team in ("t0", "t1")
        ),
        *(
            play(game_code="crowd", game_date=LATE, team_id=team)
            for team in ("t0", "t1", "t2")
        ),
        *(
            play(game_code="unseen", game_date=LATE, team_id=team)
            for team in ("x", "x", "y", "0")
        ),
    ]
    history = league(LATE - timedelta(80), 80) + league(LATE, 50) + edge_case_games
    results = [
        game_winner_model(
            large,
            write_fact_table(
                tmp_path / str(reverse), history + league(last_day, 1, reverse)
            ),
        )
        for reverse in (False, True)
    ]
    rows = results[0].collect()
    assert np.mean([(row.probability > 0.5) == row.a_won for row in rows]) > 0.8
    edge_case_predictions = [
        (r.game_code, r.a_won, r.probability) for r in rows if not r.game_code.isdigit()
    ]
    assert edge_case_predictions == [("unseen", True, 0.5)]
    joined_df = results[0].join(results[1], ["game_code", "game_date"])
    assert not joined_df.filter(F.col("game_date") == last_day).isEmpty()
    assert all(row[5] == pytest.approx(row[9]) for row in joined_df.collect())


def test_event_types_are_predicted_from_descriptions_ignoring_case(spark, tmp_path):
    templates = {
        "1": "{} Jump shot: Made",
        "2": "{} Jump shot: Missed",
        "4": "{} Rebound",
    }
    training_plays = [
        play(text.format(name), event_type=code, game_date=EARLY)
        for code, text in templates.items()
        for name in ("Ash", "Elm", "Oak")
    ]
    cases = {
        ("Yew Rebound", None, EARLY): "4",
        ("YEW JUMP SHOT: MADE", "01", EARLY): "1",
        ("ash jump shot: missed", "99", EARLY): "2",
        ("Elm Jump shot: Made", "7", LATE): "1",
    }
    plays = [play(text, event_type=code, game_date=day) for text, code, day in cases]
    ignored_plays = [play(text, game_date=LATE) for text in ("", None)]
    result = event_type_repair(
        spark, write_fact_table(tmp_path, plays + training_plays + ignored_plays)
    )
    assert_rows_equal(
        result, [(n, key[1], code) for n, (key, code) in enumerate(cases.items())]
    )


def test_event_type_model_is_robust_to_frequent_noise_tokens(spark, tmp_path):
    rng = random.Random(8)
    noise_tokens = ["".join(letters) for letters in product("bcdfghklmnp", repeat=3)]
    keywords = ["made", "missed", "rebound", "turnover", "foul"]

    def make_plays(count: int, day: date) -> list[dict]:
        descriptions = [
            " ".join([keywords[n % 5], *rng.sample(noise_tokens, 1_250)])
            for n in range(count)
        ]
        return [
            play(text, event_type=str(n % 5), game_date=day)
            for n, text in enumerate(descriptions)
        ]

    data_dir = write_fact_table(
        tmp_path, make_plays(1_000, EARLY) + make_plays(100, LATE)
    )
    rows = event_type_repair(spark, data_dir).collect()
    assert np.mean([row.event_type == row.predicted_type for row in rows]) >= 0.97


@pytest.mark.parametrize("codes, proposed", [([], None), (["5"], "5")])
def test_event_type_model_handles_empty_or_single_row_training_data(
    spark, tmp_path, codes, proposed
):
    training_plays = [play("?", event_type=code, game_date=EARLY) for code in codes]
    result = event_type_repair(
        spark,
        write_fact_table(tmp_path, [play("12 34", game_date=LATE), *training_plays]),
    )
    assert_rows_equal(result, [(0, None, proposed)])


def make_zone_shots(zone_counts: dict[str, tuple[int, int, int]]) -> list[dict]:
    """Build shots at the upper bound of the near zone and the lower bounds of the other two."""
    return EDGE_CASE_PLAYS * 20 + [
        play(player_id=player, locy=distance)
        for player, counts in (
            zone_counts | {"rare": (19, 0, 0), "0": (30, 0, 0)}
        ).items()
        for distance, count in zip((74, 75, 225), counts)
        for _ in range(count)
    ]


def test_similar_shooters_match_brute_force_nearest_neighbors(spark, tmp_path):
    rng = random.Random(6)
    counts = {f"p{n}": tuple(rng.randint(7, 30) for _ in range(3)) for n in range(40)}
    counts |= {f"twin{n}": (20, 0, 0) for n in range(8)} | {
        "mid": (0, 20, 0),
        "far": (0, 0, 20),
    }
    shares = {player: np.divide(zones, sum(zones)) for player, zones in counts.items()}
    rows = similar_shooters(
        spark, write_fact_table(tmp_path, make_zone_shots(counts))
    ).collect()
    assert (
        len({(row.player_id, row.similar_id) for row in rows})
        == len(rows)
        == 5 * len(counts)
    )
    for player, rank, neighbor, distance in rows:
        exact_distances = {
            p: math.dist(shares[player], shares[p]) for p in shares if p != player
        }
        assert distance == pytest.approx(exact_distances[neighbor], abs=1e-9)
        assert distance == pytest.approx(
            sorted(exact_distances.values())[rank - 1], abs=1e-9
        )


def test_archetypes_recover_synthetic_clusters_ordered_by_shot_distance(
    spark, tmp_path
):
    rng = random.Random(7)
    centroids = [(40, 3, 3), (10, 40, 3), (20, 3, 25), (3, 3, 40)]
    counts = {
        f"{cluster_id}-{i}": tuple(count + rng.randint(-3, 3) for count in centroid)
        for cluster_id, centroid in enumerate(centroids)
        for i in range(12)
    }
    result = shooter_archetypes(
        spark, write_fact_table(tmp_path, make_zone_shots(counts))
    )
    expected = [
        (player, sum(zones), int(player[0])) for player, zones in counts.items()
    ]
    assert_rows_equal(result.select("player_id", "shots", "archetype"), expected)


def test_four_near_identical_profiles_get_distinct_archetypes(spark, tmp_path):
    shares = [(0.5 + step / 2_000, 0.25, 0.25 - step / 2_000) for step in (3, 2, 1, 0)]
    rows = [(i, *shares[i % 4]) for i in range(120)]
    profiles_df = make_df(
        spark, rows, player="int", **dict.fromkeys(SHARE_COLUMNS, "double")
    )
    result = assign_archetypes(profiles_df).select("player", "archetype")
    assert_rows_equal(result, [(i, i % 4) for i in range(120)])


def test_single_distinct_profile_yields_one_archetype(spark, tmp_path):
    result = shooter_archetypes(
        spark,
        write_fact_table(tmp_path, make_zone_shots({"a": (20, 0, 0), "b": (40, 0, 0)})),
    )
    assert_rows_equal(
        result, [("a", 20, 1.0, 0.0, 0.0, 0), ("b", 40, 1.0, 0.0, 0.0, 0)]
    )


def test_shot_model_beats_mean_baseline_on_holdout(spark):
    _, labels, probabilities = zip(
        *shot_make_model(spark, sample_data_dir("sf0.1")).collect()
    )
    assert log_loss(labels, probabilities) < 0.98 * log_loss(labels, np.mean(labels))
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.04)


def test_winner_model_beats_random_baseline_on_holdout(spark):
    rows = game_winner_model(spark, sample_data_dir("sf0.1")).collect()
    assert (
        np.mean([r.probability > 0.5 if r.a_won else r.probability < 0.5 for r in rows])
        >= 0.54
    )
    assert np.mean([(row.probability - row.a_won) ** 2 for row in rows]) < 0.25


def test_event_type_model_is_accurate_on_holdout(spark, sample_dir):
    codes = [str(code) for code in range(21)]
    labeled_df = event_type_repair(spark, sample_dir).filter(
        F.col("event_type").isin(codes)
    )
    assert (
        np.mean([row.event_type == row.predicted_type for row in labeled_df.collect()])
        >= 0.97
    )


def test_archetypes_explain_most_variance_in_sample_profiles(spark):
    result = shooter_archetypes(spark, sample_data_dir("sf0.1"))
    rows = np.array(result.select(*SHARE_COLUMNS, "archetype").collect())
    profiles, cluster_ids = rows[:, :3], rows[:, 3]
    clusters = [profiles[cluster_ids == cluster_id] for cluster_id in range(4)]
    within_cluster_sse = sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.25 * len(profiles) * profiles.var(axis=0).sum()
