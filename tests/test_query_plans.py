"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from starplay.plans import derived, extract, repair
from starplay.reports import clutch, dashboard, leaders, lineups, overviews, possessions
from starplay.schemas import (
    CSV_OBJECTS,
    PBP_DOCS,
    PLAY_BY_PLAY,
    PLAYERS,
    SCHEDULE_DOCS,
    STAGING_PBP,
)
from starplay.session import checkpoint, get_shared_dir
from starplay.sources.csv_files import parse_records, split_objects_into_records
from starplay.sources.documents import get_latest_valid_fetches, parse_games
from starplay.sources.tables import read_table
from starplay.sources.warehouse import Warehouse
from tests.support import get_query_plan


def find_plan_nodes(plan: str, name_pattern: str) -> list[str]:
    """Return the details of each node in a formatted plan whose name matches the pattern."""
    return re.findall(rf"(?ms)^\(\d+\) {name_pattern}\b.*?$.*?(?:\n\n|\Z)", plan)


def find_fact_scan(plan: str) -> str:
    (scan,) = (node for node in find_plan_nodes(plan, "Scan") if "play_by_play" in node)
    return scan


def find_exchanges(
    transform: Callable[..., DataFrame], *input_dfs: DataFrame
) -> list[str]:
    """Return the shuffles and broadcasts for a transform's result and its module's checkpoints."""
    with patch(
        f"{transform.__module__}.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        result = transform(*input_dfs)
    dfs = [result, *(call.args[0] for call in checkpoint_spy.call_args_list)]
    # An executed plan lists its nodes twice, so force a new plan for each DataFrame.
    return [
        node
        for df in dfs
        for node in find_plan_nodes(get_query_plan(df.select("*")), r"\w*Exchange")
    ]


@pytest.mark.parametrize(
    "job", [dashboard.player_profile, dashboard.monthly_shooting_splits]
)
def test_name_lookup_pushes_down_player_id_filter(spark, sample_dir, job):
    scan = find_fact_scan(get_query_plan(job(spark, sample_dir)))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(player_id", scan)


def test_leaderboard_uses_single_fact_scan_with_column_pruning(spark, sample_dir):
    scan = find_fact_scan(
        get_query_plan(leaders.top_three_point_shooters(spark, sample_dir))
    )
    assert "ReadSchema: struct<description:string,player_id:string>" in scan


def test_sample_applies_partial_limit_before_shuffle(spark, sample_dir):
    limits = find_plan_nodes(
        get_query_plan(overviews.shot_chart_sample(spark, sample_dir)),
        "WindowGroupLimit",
    )
    assert any("Partial" in limit for limit in limits)


def test_documents_are_parsed_once_without_shuffling_bodies(spark, sample_dir):
    latest_df = get_latest_valid_fetches(
        parse_games(read_table(spark, sample_dir, PBP_DOCS)), "game_id"
    )
    plan = get_query_plan(latest_df.select("game_id", "plays"))
    assert sum('"closed":true' in node for node in find_plan_nodes(plan, r"\w+")) == 1
    (shuffle,) = find_plan_nodes(plan, "Exchange")
    assert "body" not in shuffle


def test_csv_records_are_parsed_once_without_shuffle(spark, sample_dir):
    records_df = split_objects_into_records(read_table(spark, sample_dir, CSV_OBJECTS))
    plan = get_query_plan(parse_records(records_df, STAGING_PBP).dropna(subset="fault"))
    assert plan.count("split(record") == 1 and not find_plan_nodes(plan, "Exchange")


def test_play_extract_scans_bodies_once_without_shuffling_them(large, sample_dir):
    fetch_dfs = [
        read_table(large, sample_dir, table) for table in (SCHEDULE_DOCS, PBP_DOCS)
    ]
    plan = get_query_plan(extract.select_game_documents(*fetch_dfs))
    assert sum("pbp_docs" in scan for scan in find_plan_nodes(plan, "Scan")) == 1
    assert not any("body" in shuffle for shuffle in find_plan_nodes(plan, "Exchange"))
    assert "pbp_docs" not in get_query_plan(extract.extract_plays(large, sample_dir))


@pytest.mark.parametrize(
    "report, shuffles",
    [
        (lineups.find_spells, 1),
        (
            lambda fetches_df: possessions.compute_pace_and_ratings(
                possessions.build_game_events(fetches_df)
            ),
            2,
        ),
        (clutch.split_clutch_shots, 2),
    ],
)
def test_windows_partitioned_by_game_share_one_shuffle(
    spark, sample_dir, report, shuffles
):
    plan = get_query_plan(report(read_table(spark, sample_dir, PBP_DOCS)))
    assert (
        len(find_plan_nodes(plan, "Exchange")) == shuffles
        and len(find_plan_nodes(plan, "Scan")) == 1
    )


def test_duplicate_candidates_are_shuffled_once_and_never_broadcast(spark, sample_dir):
    exchanges = find_exchanges(
        repair.find_surplus, read_table(spark, sample_dir, PLAY_BY_PLAY)
    )
    assert [node.split()[1] for node in exchanges if "play#" in node] == ["Exchange"]


@pytest.mark.parametrize("session, expected", [("spark", []), ("large", ["Exchange"])])
def test_name_mentions_are_shuffled_at_most_once(
    request, sample_dir, session, expected
):
    session = request.getfixturevalue(session)
    input_dfs = (
        read_table(session, sample_dir, table) for table in (PLAY_BY_PLAY, PLAYERS)
    )
    exchanges = find_exchanges(derived.link_names, *input_dfs)
    assert [
        node.split()[1] for node in exchanges if re.search("(pk_id|role)#", node)
    ] == expected


def test_warehouse_root_defaults_to_shared_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    get_shared_dir(spark)
    assert Warehouse.at(session).root.startswith(f"{tmp_path}/starplay-")
