"""Tests for warehouse loads, including idempotent reruns and crash recovery."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starplay import schemas
from starplay.cli import main
from starplay.plans import (
    clean_load,
    incremental,
    load,
    publish,
    realign,
    repair,
    summaries,
)
from starplay.sources.warehouse import Warehouse
from tests.builders import (
    MISSED_TWO,
    MADE_THREE,
    MADE_TWO,
    day,
    make_table_df,
    with_primary_keys,
    play,
    write_table,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_reference_sql,
    assert_rows_equal,
    assert_unique_keys,
    data_file_mtimes,
    get_query_plan,
    stored,
)

FACT = schemas.PLAY_BY_PLAY


@pytest.fixture
def data_dir(tmp_path) -> Path:
    """Write tables with game ``kept`` loaded once, ``doubled`` twice, and ``moved`` and ``new`` staged."""
    loaded = {
        ("kept", day(-40)): [MADE_TWO, MADE_TWO, MISSED_TWO],
        ("doubled", day(-5)): [MADE_TWO, MISSED_TWO, MISSED_TWO] * 2,
        ("moved", day(0)): [MISSED_TWO, MADE_THREE],
    }
    staged = {
        "moved": [MADE_THREE] * 2,
        "new": [MADE_TWO, MISSED_TWO] * 5,
        "undated": [MADE_TWO],
        "unlisted": [MADE_TWO],
    }
    dates = {"moved": day(30), "new": day(31), "undated": None}
    tables = {
        FACT: with_primary_keys(
            play(text, game_code=code, game_date=date)
            for (code, date), descriptions in loaded.items()
            for text in descriptions
        ),
        schemas.GAME_SCHEDULE: [
            {"game_code": code, "game_date": date} for code, date in loaded
        ],
        schemas.PLAYERS: [{"player_id": "p1"}, {"player_id": "retired"}],
        schemas.TEAMS: [{"team_id": "t1"}],
        schemas.STAGING_PBP: [
            play(text, game_code=code) for code in staged for text in staged[code]
        ],
        schemas.STAGING_SCHEDULE: [
            {"game_code": code, "game_date": date} for code, date in dates.items()
        ],
        schemas.STAGING_PLAYERS: [{"player_id": "p1", "jersey": "7"}],
        schemas.STAGING_TEAMS: [{"team_id": "t1"}],
    }
    for table, rows in tables.items():
        write_table(tmp_path / "data", table, rows)
    return tmp_path / "data"


def test_fact_keys_follow_play_order_and_date_filter_prunes_partitions(
    spark, data_dir, warehouse
):
    fact_df = load.load_play_by_play(spark, data_dir, warehouse.root)
    last_day_df = fact_df.filter(F.col("game_date") > day(30))
    assert [row.description for row in last_day_df.orderBy("pk_id").collect()] == [
        MADE_TWO,
        MISSED_TWO,
    ] * 5
    assert "PartitionFilters: [isnotnull(game_date" in get_query_plan(last_day_df)
    assert_rows_equal(
        stored(spark, warehouse.root, "undated_plays").select("game_code"),
        [("undated",)],
    )


def test_dense_keys_are_consecutive_from_zero_in_date_order(large, awkward_dir):
    fact_df = load.load_play_by_play(large, awkward_dir, dense_keys=True)
    assert_matches_reference_sql(fact_df, load.load_play_by_play, awkward_dir)
    keys, dates = zip(*sorted(fact_df.select("pk_id", "game_date").collect()))
    assert keys == tuple(range(len(keys))) and list(dates) == sorted(dates)


def test_rebuild_replaces_all_existing_rows(spark, data_dir, warehouse):
    warehouse.start_from(data_dir, schemas.STAR_TABLES)
    job = load.rebuild_tables
    assert_matches_reference_sql(job(spark, data_dir, warehouse.root), job, data_dir)


def test_shooting_totals_update_is_idempotent(spark, data_dir, warehouse):
    job = summaries.maintain_shooting_totals
    input_mtimes = data_file_mtimes(data_dir)
    job(spark, data_dir, warehouse.root)
    assert_matches_reference_sql(job(spark, data_dir, warehouse.root), job, data_dir)
    assert data_file_mtimes(data_dir) == input_mtimes


def test_upsert_is_idempotent_and_quarantines_null_key_rows(spark, data_dir, warehouse):
    write_table(data_dir, schemas.STAGING_PLAYERS, [{"last_name": "Keyless"}])
    for outcome in ("updated", "unchanged"):
        merged_df = incremental.upsert_players(spark, data_dir, warehouse.root)
        assert_rows_equal(
            merged_df.select("player_id", "outcome"),
            [("p1", outcome), ("retired", "kept")],
        )
        assert_rows_equal(warehouse.read(schemas.PLAYERS), merged_df.drop("outcome"))
    assert (
        stored(spark, warehouse.root, "keyless_players").first().last_name == "Keyless"
    )


@pytest.mark.parametrize(
    "job",
    [
        incremental.append_new_games,
        incremental.replace_redelivered_games,
        repair.remove_repeated_loads,
    ],
)
def test_unaffected_partitions_are_not_rewritten(spark, data_dir, warehouse, job):
    warehouse.start_from(data_dir, [FACT])
    partition_dir = Path(warehouse.path(FACT)) / f"game_date={day(-40)}"
    mtimes_before = data_file_mtimes(partition_dir)
    job(spark, data_dir, warehouse.root)
    assert mtimes_before and data_file_mtimes(partition_dir) == mtimes_before


def test_subsequent_append_does_not_read_unaffected_partitions(
    spark, data_dir, warehouse, tmp_path
):
    incremental.replace_redelivered_games(spark, data_dir, warehouse.root)
    original_contents = {
        path: path.read_bytes() for path in data_file_mtimes(Path(warehouse.path(FACT)))
    }
    for path in original_contents:
        path.write_bytes(b"made unreadable for the test")
    staged_plays = [
        play(game_code=code) for code in ("new", "kept", "newer", "strange")
    ]
    staged_schedule = [
        {"game_code": code, "game_date": day(50)} for code in ("new", "kept", "newer")
    ]
    write_table(tmp_path / "next", schemas.STAGING_PBP, staged_plays)
    write_table(tmp_path / "next", schemas.STAGING_SCHEDULE, staged_schedule)
    incremental.append_new_games(spark, tmp_path / "next", warehouse.root)
    for path, content in original_contents.items():
        path.write_bytes(content)

    appended_df = warehouse.read(FACT).filter(F.col("game_date") == day(50))
    assert_rows_equal(appended_df.select("game_code"), [("newer",)])
    assert_unique_keys(warehouse.read(FACT))
    undated_df = stored(spark, warehouse.root, "undated_plays").select("game_code")
    assert_rows_equal(undated_df, [("undated",), ("unlisted",), ("strange",)])


def test_keys_stay_unique_across_period_appends(spark, data_dir, warehouse):
    appended_df = incremental.append_period_games(spark, data_dir, warehouse.root)
    assert_rows_equal(appended_df, [("new", day(31), "day", 10)])
    write_table(
        data_dir,
        schemas.STAGING_SCHEDULE,
        [{"game_code": "undated", "game_date": day(9)}],
    )
    appended_df = incremental.append_period_games(spark, data_dir, warehouse.root)
    assert_rows_equal(appended_df, [("undated", day(9), "month", 1)])
    assert_unique_keys(warehouse.read(FACT))


def test_quarantined_null_key_rows_accumulate_across_batches(
    spark, data_dir, warehouse, tmp_path
):
    write_table(data_dir, schemas.STAGING_TEAMS, [{"city": "Ash"}])
    load.load_dimensions(spark, data_dir, warehouse.root)
    for table in schemas.DIMENSIONS.values():
        write_table(tmp_path / "next", table, [{"city": "Elm"}])
    load.load_dimensions(spark, tmp_path / "next", warehouse.root)
    assert_rows_equal(
        stored(spark, warehouse.root, "keyless_teams").select("city"),
        [("Ash",), ("Elm",)],
    )
    assert_rows_equal(warehouse.read(schemas.TEAMS).select("team_id"), [("t1",)] * 2)


def test_update_totals_rewrites_only_affected_months(spark, data_dir, warehouse):
    source = Warehouse.at(spark, data_dir)
    summaries.build_totals(warehouse, source.read(FACT))
    partition_dir = (
        Path(warehouse.path(summaries.SHOOTING_TOTALS)) / "month_start=2015-12-01"
    )
    mtimes_before = data_file_mtimes(partition_dir)
    updated_months = summaries.update_totals(
        warehouse,
        source.read(schemas.STAGING_PBP),
        source.read(schemas.STAGING_SCHEDULE),
    )
    assert updated_months == ["2016-01-01", "2016-02-01"]
    assert mtimes_before and data_file_mtimes(partition_dir) == mtimes_before


def test_partial_append_is_rolled_back_on_retry(
    spark, data_dir, warehouse, monkeypatch
):
    def crash_after_partial_write(self, receipt):
        partition_dir = f"{self.path(FACT)}/game_date={day(31)}"
        partial_rows = spark.read.parquet(partition_dir).limit(4).toArrow()
        spark.createDataFrame(partial_rows).write.parquet(
            partition_dir, mode="overwrite"
        )
        raise SimulatedCrash

    job = incremental.append_new_games
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "mark", crash_after_partial_write)
        job(spark, data_dir, warehouse.root)
    assert_matches_reference_sql(
        job(spark, data_dir, warehouse.root, runs=1), job, data_dir
    )


def test_stale_task_output_from_killed_job_is_not_committed(spark, data_dir, warehouse):
    warehouse.start_from(data_dir, [FACT])
    fact_dir = Path(warehouse.path(FACT))
    partition = f"game_date={day(0)}"
    stale_task_dir = fact_dir / "_temporary" / "0" / "task_1_m_000000" / partition
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        min(data_file_mtimes(fact_dir / partition)),
        stale_task_dir / "part-leftover.parquet",
    )
    job = incremental.append_new_games
    assert_matches_reference_sql(
        job(spark, data_dir, warehouse.root, runs=1), job, data_dir
    )


def test_append_rejects_unpartitioned_fact_table(spark, data_dir):
    mtimes_before = data_file_mtimes(data_dir / "play_by_play.parquet")
    with pytest.raises(ValueError, match="folder per game_date"):
        incremental.append_new_games(spark, data_dir, data_dir)
    assert data_file_mtimes(data_dir / "play_by_play.parquet") == mtimes_before


def test_interrupted_partition_rewrite_completes_on_retry(
    spark, data_dir, warehouse, monkeypatch
):
    # This game shares a date partition with the redelivered game, so the crash below deletes it too.
    write_table(
        data_dir, FACT, [play(game_code="bystander", game_date=day(0), pk_id=100)]
    )

    def delete_partition_and_crash(self, *_):
        shutil.rmtree(f"{self.path(FACT)}/game_date={day(0)}")
        raise SimulatedCrash

    job = incremental.replace_redelivered_games
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "_swap_in", delete_partition_and_crash)
        job(spark, data_dir, warehouse.root)
    merged_df = job(spark, data_dir, warehouse.root)
    assert_rows_equal(
        merged_df.drop("pk_id", "origin"), job(spark, data_dir).drop("pk_id", "origin")
    )
    assert_rows_equal(
        merged_df.filter("game_code = 'bystander'").select("pk_id"), [(100,)]
    )


def test_repair_archives_removed_rows_and_is_idempotent(spark, data_dir, warehouse):
    for copies in (2, 1):
        report_df = repair.remove_repeated_loads(spark, data_dir, warehouse.root)
        expected = [("kept", 1), ("doubled", copies), ("moved", 1)]
        assert_rows_equal(report_df.select("game_code", "copies"), expected)
        assert_rows_equal(
            warehouse.read(repair.REMOVED_PLAYS).select("pk_id"), [(6,), (7,), (8,)]
        )


def test_repair_report_rereads_only_rewritten_partitions(spark, data_dir, warehouse):
    report_df = repair.remove_repeated_loads(spark, data_dir, warehouse.root)
    # Deliberately corrupt the other partitions so that any further read of them fails.
    for path in data_file_mtimes(Path(warehouse.path(FACT))):
        if path.parent.name != f"game_date={day(-5)}":
            path.write_bytes(b"made unreadable for the test")
    assert_matches_reference_sql(report_df, repair.remove_repeated_loads, data_dir)


@pytest.mark.parametrize("copies", [1, 3])
def test_repair_skips_games_with_null_code_or_date(spark, tmp_path, warehouse, copies):
    plays = [play(game_code=None)] * 2 + [play(game_code=None, game_date=day(1))] * 2
    plays += [play(game_date=None), play(game_code="bystander")]
    plays += [play(None, player_id=None), play("")] * copies
    write_table(tmp_path, FACT, with_primary_keys(plays))
    assert_rows_equal(
        repair.remove_repeated_loads(spark, tmp_path, warehouse.root),
        [("bystander", day(0), 1, 1, 1, 5), ("G1", day(0), copies, 2 * copies, 2, 7)],
    )
    assert_rows_equal(warehouse.read(FACT).select("pk_id"), zip(range(8)))


@pytest.mark.parametrize("session", ["spark", "large"])
def test_deduplication_keeps_lowest_keys_among_identical_plays(request, session):
    plays = ([play(None, locx=None, team_id=None)] * 20 + [play("")] * 2 + [play()]) * 3
    plays += [play(game_code="sound")] * 30 + [play(MISSED_TWO, game_code="sound")] * 7
    plays += [play(game_code=None)] * 2
    duplicates_df = repair.find_surplus(
        make_table_df(request.getfixturevalue(session), FACT, with_primary_keys(plays))
    )
    assert_rows_equal(duplicates_df.select("pk_id"), zip(range(23, 69)))


def test_repair_report_matches_stored_rows_despite_duplicate_keys(
    spark, tmp_path, warehouse
):
    keys_by_game = {
        ("doubled", 0): [1, 2],
        ("same day", 0): [0, 2],
        ("next day", 1): [2, 2],
    }
    plays = [
        play(text, pk_id=key, game_code=code, game_date=day(offset))
        for (code, offset), keys in keys_by_game.items()
        for key, text in zip(
            keys, [MADE_TWO, MADE_TWO if code == "doubled" else MISSED_TWO]
        )
    ]
    write_table(tmp_path, FACT, plays)
    report_df = repair.remove_repeated_loads(spark, tmp_path, warehouse.root)
    assert_rows_equal(
        report_df.select("game_code", "rows_after", "last_pk_id"),
        warehouse.read(FACT).groupBy("game_code").agg(F.count("*"), F.max("pk_id")),
    )


def test_inferred_player_names_match_roster(spark, sample_dir, warehouse):
    write_table(warehouse.root, schemas.PLAYERS, [])
    num_added = realign.add_unlisted_players(spark, sample_dir, warehouse.root).count()
    assert realign.add_unlisted_players(spark, sample_dir, warehouse.root).isEmpty()
    inferred, roster = (
        dict(
            stored(spark, root_dir, "players")
            .select("player_id", "last_name")
            .collect()
        )
        for root_dir in (warehouse.root, sample_dir)
    )
    name_matches = [
        inferred[player_id] == roster[player_id]
        for player_id in inferred.keys() & roster.keys()
    ]
    assert len(inferred) == num_added > 100 and sum(name_matches) > 0.95 * len(
        name_matches
    )


def test_release_is_published_only_if_quality_checks_pass(
    spark, data_dir, warehouse, capsys
):
    releases = publish.Releases(warehouse)
    report_df = publish.gated_publish(spark, data_dir, warehouse.root)
    assert_matches_reference_sql(report_df, publish.gated_publish, data_dir)
    assert all(row.published for row in report_df.collect())
    valid_release = releases.current()

    write_table(data_dir, schemas.STAGING_TEAMS, [{"team_id": "t1"}])
    report_df = publish.gated_publish(spark, data_dir, warehouse.root)
    assert_rows_equal(
        report_df.filter("NOT passed").select("table_name", "published"),
        [("teams", False)],
    )
    assert (
        releases.current() == valid_release
        and valid_release.read(schemas.TEAMS).count() == 1
    )
    assert main(["published", "--data", warehouse.root]) == 0
    assert capsys.readouterr().out == f"{valid_release.root}\n"


def test_clean_load_quarantines_invalid_rows_with_reasons(spark, data_dir, warehouse):
    teams = [{"team_id": "t1"}, {"team_id": "t2"}, {"team_id": "t2", "city": "Elm"}, {}]
    write_table(data_dir, schemas.STAGING_TEAMS, teams)
    write_table(data_dir, schemas.STAGING_PBP, [play(game_code="new", team_id="t2")])
    clean_load.clean_star_load(spark, data_dir, warehouse.root)
    assert_rows_equal(warehouse.read(schemas.TEAMS).select("team_id"), [("t1",)])
    assert_rows_equal(
        stored(spark, warehouse.root, "quarantined_teams").select("team_id", "reason"),
        [("t2", "conflicting_rows"), ("t2", "conflicting_rows"), (None, "null_key")],
    )
    assert_rows_equal(
        stored(spark, warehouse.root, "quarantined_play_by_play").select(
            "game_code", "reason"
        ),
        [("new", "no_team"), ("undated", "no_game"), ("unlisted", "no_game")],
    )
