"""Test that streams produce the same tables regardless of batching, input order and restarts."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from starplay.schemas import PBP_DOCS, PLAY_BY_PLAY, STAGING_PBP, STAGING_SCHEDULE
from starplay.sources.tables import read_table, table_path
from starplay.streaming import documents, plays
from tests.builders import GAME_DATE, fetch, game_body, play, write_table
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    data_file_mtimes,
    stored,
)

SOURCES = {
    documents.stream_play_ingest: PBP_DOCS,
    documents.stream_play_ticker: PBP_DOCS,
    documents.stream_scoreboard: PBP_DOCS,
    documents.stream_feed_health: PBP_DOCS,
    plays.stream_fact_load: STAGING_PBP,
    plays.stream_shooting_leaders: PLAY_BY_PLAY,
}


def delete_last_commits(out_dir: Path) -> None:
    """Simulate each stream crashing after writing its last batch but before committing it."""
    for commits_dir in out_dir.glob("_streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", SOURCES)
def test_late_files_and_batch_replay_do_not_affect_results(
    spark, awkward_dir, tmp_path, job
):
    source = SOURCES[job]
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    schedule_table = STAGING_SCHEDULE.name
    shutil.copytree(
        table_path(awkward_dir, schedule_table), table_path(data_dir, schedule_table)
    )
    rows = [row.asDict() for row in read_table(spark, awkward_dir, source).collect()]
    write_table(data_dir, source, rows[25:])
    job(spark, data_dir, out_dir)
    delete_last_commits(out_dir)
    # Simulate an mtime-preserving copy: this file appears decades older than the first.
    os.utime(write_table(data_dir, source, rows[:25]), (0, 0))
    assert_matches_reference_sql(job(spark, data_dir, out_dir), job, awkward_dir)


def test_ingest_quarantines_invalid_fetches_and_is_idempotent(spark, tmp_path):
    # The truncated body is synthetic.
    fetches = [
        fetch(1, game_body([{"de": "a"}])),
        fetch(2, '{"g":'),
        fetch(3, game_body([])),
    ]
    write_table(tmp_path, PBP_DOCS, fetches)
    documents.stream_play_ingest(spark, tmp_path, tmp_path / "out")
    initial_mtimes = data_file_mtimes(tmp_path / "out")
    assert documents.stream_play_ingest(spark, tmp_path, tmp_path / "out").count() == 1
    assert data_file_mtimes(tmp_path / "out") == initial_mtimes
    rejected_df = stored(spark, tmp_path / "out", "rejected_fetches")
    assert_rows_equal(
        rejected_df.select("doc_id", "reason"), [(2, "invalid_json"), (3, "no_plays")]
    )


def test_scoreboard_keeps_latest_record_by_fetch_time_across_months(spark, tmp_path):
    for doc_id, hour, expected_id in [(1, 0, 1), (2, 2_000, 2), (3, 1_000, 2)]:
        write_table(
            tmp_path, PBP_DOCS, [fetch(doc_id, game_body([{"hs": doc_id}]), hour)]
        )
        scoreboard_df = documents.stream_scoreboard(spark, tmp_path, tmp_path / "out")
        assert_rows_equal(
            scoreboard_df.select("doc_id", "home_score"), [(expected_id, expected_id)]
        )


def test_scoreboard_rewrites_only_changed_date_partitions(spark, tmp_path):
    def ingest_fetches(*fetches: tuple[int, int, str]) -> dict:
        rows = [
            fetch(n, game_body([{"hs": n}]), hour, game_id=game)
            for n, hour, game in fetches
        ]
        write_table(tmp_path, PBP_DOCS, rows)
        documents.stream_scoreboard(spark, tmp_path, tmp_path / "out")
        return data_file_mtimes(tmp_path / "out" / "scoreboard.parquet")

    before = ingest_fetches((1, 0, "refetched"), (2, 24, "quiet"), (3, 50, "late"))
    after = ingest_fetches((4, 72, "refetched"), (5, 49, "late"))
    changed_days = {path.parent.name[-2:] for path, _ in before.items() ^ after.items()}
    assert changed_days == {"01", "04"}


def test_fact_stream_quarantines_plays_without_game_date(spark, tmp_path):
    schedule = [{"game_code": "G1", "game_date": GAME_DATE}, {"game_code": "G2"}]
    write_table(tmp_path, STAGING_SCHEDULE, schedule)
    write_table(
        tmp_path,
        STAGING_PBP,
        [play(game_code=code) for code in ("G1", "G2", "G3", None)],
    )
    assert plays.stream_fact_load(spark, tmp_path, tmp_path / "out").count() == 1
    undated_df = stored(spark, tmp_path / "out", "undated_arrivals")
    assert_rows_equal(undated_df.select("game_code"), [("G2",), ("G3",), (None,)])


def test_shooting_leaders_stream_consumes_fact_stream_output(spark, tmp_path):
    write_table(
        tmp_path, STAGING_SCHEDULE, [{"game_code": "G1", "game_date": GAME_DATE}]
    )
    for made_shots in (1, 2):
        write_table(tmp_path, STAGING_PBP, [play()])
        plays.stream_fact_load(spark, tmp_path, tmp_path / "star")
        leaders_df = plays.stream_shooting_leaders(
            spark, tmp_path / "star", tmp_path / "board"
        )
        assert_rows_equal(leaders_df, [(2015, "2pt", 1, "p1", made_shots, made_shots)])
