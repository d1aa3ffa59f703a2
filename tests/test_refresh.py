"""End-to-end CLI tests, from landed JSON files to a validated star schema and its reports.

All documents are synthetic, including the truncated one.
"""

from __future__ import annotations

import csv
import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from starplay import schemas
from starplay.cli import main
from starplay.plans import extract, load
from starplay.plans.intake import ingest_landed_documents
from starplay.plans.refresh import TASKS, SeasonRefresh
from starplay.sources.tables import read_table
from tests.builders import (
    MISSED_TWO,
    MADE_TWO,
    game_body,
    roster_body,
    schedule_body,
    write_table,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    assert_unique_keys,
    data_file_mtimes,
    stored,
)

PLAYS = [
    {"de": text, "pid": 7, "tid": 1, "locX": 0, "locY": 100}
    for text in [MADE_TWO, MISSED_TWO, MADE_TWO] * 2
]
DATES = {
    "001": "2020-01-05",
    "002": "2020-02-01",
    "003": "TBD",
    "004": "2020-02-02",
    "005": "2020-02-03",
}
LANDING_DOCUMENTS = {
    "schedule.json": schedule_body(
        [{"gid": gid, "gcode": f"G{gid}", "gdte": date} for gid, date in DATES.items()]
    ),
    "schedule.retry.json": "<Error>No such document</Error>",
    "players.json": roster_body(
        {"personId": "7", "firstName": "Ash", "lastName": "Elm"}
    ),
    "teams.json": roster_body(
        {"teamId": "1", "isNBAFranchise": True, "fullName": "Owls"}
    ),
    "notes.txt": "not a document",
    "plays/004.json": '{"g": {"gcode": "G004", "pd": [',
    **{
        f"plays/{gid}.json": game_body(PLAYS, code=f"G{gid}")
        for gid in ("001", "002", "003", "9")
    },
}


def write_landing_files(landing_dir: Path, documents: dict, mtime: int) -> None:
    for name, body in documents.items():
        path = landing_dir / "far north" / "2019" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body if isinstance(body, str) else json.dumps(body))
        os.utime(path, (mtime, mtime))


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("season")
    write_landing_files(base_dir / "landing", LANDING_DOCUMENTS, 60)
    assert (
        run("intake", "--landing", base_dir / "landing", "--data", base_dir / "data")
        == 0
    )
    return base_dir / "data"


@pytest.fixture(scope="module")
def star_dir(data_dir, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("star")
    assert (
        run(
            "refresh",
            "--season",
            2019,
            "--data",
            data_dir,
            "--warehouse",
            warehouse_dir,
        )
        == 0
    )
    return warehouse_dir


def test_ingestion_records_each_fetch_once(large, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "data"
    write_landing_files(
        landing_dir, {"plays/001.json": "first", "plays/002.json": "only"}, 60
    )
    ingest_landed_documents(large, landing_dir, output_dir)
    write_landing_files(landing_dir, {"plays/001.json": "second"}, 120)
    write_landing_files(landing_dir, {"plays/003.json": "too old"}, 1)
    ingest_landed_documents(
        large, landing_dir, output_dir, since=datetime(1970, 1, 1, 0, 1)
    )
    fetches_df = read_table(large, output_dir, schemas.PBP_DOCS)
    expected = [("001", 1, "first"), ("002", 1, "only"), ("001", 2, "second")]
    assert_rows_equal(
        fetches_df.drop("doc_id"),
        [
            ("far north", 2019, gid, datetime(1970, 1, 1, 0, minute), body)
            for gid, minute, body in expected
        ],
    )
    assert fetches_df.select("doc_id").distinct().count() == 3


def test_ingestion_breaks_mtime_ties_by_file_name(large, tmp_path):
    bodies = ["b" * size for size in (3, 50, 1, 20, 9)]
    write_landing_files(
        tmp_path / "landing",
        {f"teams.{n}.json": body for n, body in enumerate(bodies)},
        60,
    )
    ingest_landed_documents(large, tmp_path / "landing", tmp_path)
    fetches_df = read_table(large, tmp_path, schemas.ROSTER_DOCS).orderBy("doc_id")
    assert [row.body for row in fetches_df.collect()] == bodies


def test_ingestion_loads_new_file_with_same_mtime_without_rereading_old_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_landing_files(landing_dir, {"teams.a.json": "first"}, 60)
    ingest_landed_documents(spark, landing_dir, tmp_path)
    write_landing_files(landing_dir, {"teams.b.json": "second"}, 60)
    # Write an invalid checksum so that any attempt to reread the first file fails.
    (landing_dir / "far north/2019/.teams.a.json.crc").write_bytes(b"crc\0\0\0\2\0junk")
    ingest_landed_documents(spark, landing_dir, tmp_path)
    fetches_df = read_table(spark, tmp_path, schemas.ROSTER_DOCS).orderBy("doc_id")
    assert [row.body for row in fetches_df.collect()] == ["first", "second"]


def test_refresh_loads_dated_games_and_records_skipped_input(spark, star_dir):
    def count_by(table_name: str, *columns: str):
        return stored(spark, star_dir, table_name).groupBy(*columns).count()

    assert_rows_equal(count_by("play_by_play", "game_code"), [("G001", 6), ("G002", 6)])
    assert_rows_equal(count_by("undated_plays", "game_code"), [("G003", 6)])
    assert_rows_equal(
        count_by("unreadable_schedule_docs", "reason"), [("invalid_json", 1)]
    )
    assert_rows_equal(
        count_by("game_extracts", "game_id", "skip_reason").dropna(),
        [("004", "invalid_json", 1), ("005", "never_fetched", 1)],
    )
    row_counts = {
        table.name: read_table(spark, star_dir, table).count()
        for table in schemas.DIMENSIONS
    }
    assert row_counts == {"game_schedule": 5, "players": 1, "teams": 1}


def test_reports_and_sql_read_refreshed_warehouse(spark, star_dir, tmp_path, capsys):
    job_args = ["run", "monthly_shooting_splits", "--set", "name=Ash Elm"]
    assert (
        run(*job_args, "--data", star_dir, "--save", tmp_path / "splits.parquet") == 0
    )
    splits_df = stored(spark, tmp_path, "splits").select(
        "month_name", "pct_2pt", "pct_3pt"
    )
    assert_rows_equal(splits_df, [("January", 2 / 3, None), ("February", 2 / 3, None)])
    assert run("sql", "SELECT full_name FROM teams", "--data", star_dir) == 0
    assert "Owls" in capsys.readouterr().out


def test_data_test_command_reports_first_failure(star_dir, tmp_path, capsys):
    assert run("test", "--data", star_dir) == 0
    assert "All data tests passed." in capsys.readouterr().out
    assert run("test", "--data", star_dir, "--min-plays", 12) == 1
    assert "Test 4 failed: play_by_play has only 12 rows." in capsys.readouterr().err
    for table in schemas.STAR_TABLES:
        write_table(tmp_path, table, [{"team_id": "t1"}] * 2)
    assert run("test", "--data", tmp_path) == 1
    assert "Test 2 failed: teams has 1 repeated keys." in capsys.readouterr().err


def test_append_command_loads_only_requested_period(star_dir, warehouse):
    append_args = ["append", "--data", star_dir, "--warehouse", warehouse.root]
    counts_per_run = []
    for options in (["--period", "week", "--run-date", "2020-02-08"], []):
        assert run(*append_args, *options) == 0
        counts_df = warehouse.read(schemas.PLAY_BY_PLAY).groupBy("game_code").count()
        counts_per_run.append(dict(counts_df.collect()))
    assert counts_per_run == [{"G002": 6}, {"G001": 6, "G002": 6}]


def test_update_appends_each_finished_game_once(spark, tmp_path, warehouse, capsys):
    def ingest_and_update(documents: dict, mtime: int, *options: str) -> str:
        write_landing_files(tmp_path / "landing", documents, mtime)
        ingest_landed_documents(spark, tmp_path / "landing", tmp_path)
        assert (
            run("update", "--data", tmp_path, "--warehouse", warehouse.root, *options)
            == 0
        )
        return capsys.readouterr().out.splitlines()[0]

    full_game_plays = [*PLAYS * 2, {"de": ""}, {"de": "Game End"}]
    finished_docs = {
        f"plays/{gid}.json": game_body(full_game_plays, code=f"G{gid}") for gid in DATES
    }
    incomplete_docs = {
        name: LANDING_DOCUMENTS[name] for name in ("plays/002.json", "plays/004.json")
    }
    last_week = ["--period", "week", "--run-date", "2020-02-04"]
    assert (
        ingest_and_update(
            LANDING_DOCUMENTS | finished_docs | incomplete_docs, 60, *last_week
        )
        == "Games appended: 1"
    )
    updated_roster = {
        "players.json": roster_body({"personId": "7", "teamId": "2"}, {"teamId": "2"})
    }
    assert ingest_and_update(finished_docs | updated_roster, 120) == "Games appended: 3"

    fact_df = warehouse.read(schemas.PLAY_BY_PLAY).orderBy("game_code", "pk_id")
    assert fact_df.select("game_code", "description").collect() == [
        (f"G{gid}", play["de"] or None)
        for gid in ("001", "002", "004", "005")
        for play in full_game_plays
    ]
    assert_unique_keys(fact_df)
    assert_rows_equal(
        warehouse.read(schemas.PLAYERS).select("player_id", "team_id"), [("7", "2")]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["game_results", "--set", "places=1"],
        ["data_tests", "--set", "min_plays=x"],
        ["extract_teams", "--set", "file_per_league=1"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("run", *arguments, "--data", tmp_path)


def test_interrupted_refresh_resumes_from_failed_task(data_dir, warehouse, monkeypatch):
    original_fill_fact = load.fill_fact

    def fill_fact_then_crash(*args):
        original_fill_fact(*args)
        raise SimulatedCrash

    refresh = SeasonRefresh(2019, data_dir, warehouse)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(load, "fill_fact", fill_fact_then_crash)
        refresh.run()
    extract_mtimes = data_file_mtimes(Path(warehouse.root) / "csv")
    assert refresh.run(resume=True) == ["insert_fact", "insert_dimensions", "test"]
    assert (
        extract_mtimes
        and data_file_mtimes(Path(warehouse.root) / "csv") == extract_mtimes
    )
    assert warehouse.read(schemas.PLAY_BY_PLAY).count() == 12
    assert_unique_keys(warehouse.read(schemas.PLAY_BY_PLAY))

    assert SeasonRefresh(2020, data_dir, warehouse).run(resume=True) == list(TASKS)
    assert all(
        warehouse.read(table).isEmpty()
        for table in (*schemas.STAGING_TABLES, *schemas.STAR_TABLES)
    )
    assert (
        not data_file_mtimes(Path(warehouse.root) / "csv").keys()
        & extract_mtimes.keys()
    )


@pytest.mark.parametrize("file_per_game", [False, True])
def test_extract_writes_each_game_to_one_file_in_play_order(
    large, data_dir, tmp_path, file_per_game
):
    extract.extract_plays(large, data_dir, tmp_path, file_per_game)
    games = []
    for path in (tmp_path / "csv").rglob("*.csv"):
        header, *records = csv.reader(path.read_text().splitlines())
        assert header == list(schemas.STAGING_PBP.columns)
        game_codes = {record[1] for record in records}
        assert len(game_codes) == 1 or not file_per_game
        games += [
            (code, [r[0] for r in records if r[1] == code]) for code in game_codes
        ]
    assert sorted(games) == [
        (code, [MADE_TWO, MISSED_TWO, MADE_TWO] * 2)
        for code in ("G001", "G002", "G003")
    ]
