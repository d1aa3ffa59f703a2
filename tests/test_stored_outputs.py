"""Test the outputs jobs write in addition to their results. The malformed bodies are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from starplay.plans.extract import documents_to_parquet
from starplay.quality.feed import skipped_documents
from starplay.reports.dashboard import (
    dashboard_monthly_splits,
    dashboard_player_profiles,
)
from starplay.schemas import PBP_DOCS
from tests.builders import fetch, game_body, write_table
from tests.support import assert_rows_equal, data_file_mtimes, stored

VALID_BODY = game_body([{"de": "Jump Ball"}])
PARTIAL_BODY = '{"g": {"gcode": "G2", "pd": [{}, {"pla": [{"de": "Jump Ball"}]}]}}'
FETCHES = [
    fetch(1, VALID_BODY),
    fetch(2, "<Error/>"),
    fetch(3, PARTIAL_BODY, game_id="002", season=2020),
]


def test_documents_to_parquet_keeps_partial_games_and_overwrites_all_output_on_rerun(
    spark, tmp_path
):
    write_table(tmp_path / "all", PBP_DOCS, FETCHES)
    plays_df = documents_to_parquet(spark, tmp_path / "all", tmp_path)
    assert_rows_equal(
        plays_df.select("season", "is_partial"), [(2019, False), (2020, True)]
    )
    quarantine_df = stored(spark, tmp_path, "quarantined_play_docs")
    assert_rows_equal(
        quarantine_df.select("body", "reason"), [("<Error/>", "invalid_json")]
    )

    write_table(tmp_path / "one", PBP_DOCS, FETCHES[:1])
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    documents_to_parquet(session, tmp_path / "one", tmp_path)
    output_files = data_file_mtimes(tmp_path / "document_plays.parquet")
    assert [path.parent.name for path in output_files] == ["season=2019"]
    assert stored(spark, tmp_path, "quarantined_play_docs").isEmpty()


def test_skipped_documents_are_written_with_their_bodies(spark, tmp_path):
    write_table(tmp_path, PBP_DOCS, FETCHES)
    skipped_documents(spark, tmp_path, tmp_path)
    assert_rows_equal(
        stored(spark, tmp_path, "skipped_documents").select(
            "body", "reason", "has_good_copy"
        ),
        [
            ("<Error/>", "invalid_json", True),
            (PARTIAL_BODY, "period_without_pla", False),
        ],
    )


@pytest.mark.parametrize(
    "job, column",
    [(dashboard_player_profiles, "full_name"), (dashboard_monthly_splits, "player_id")],
)
def test_dashboard_files_are_range_partitioned_and_sorted(
    large, sample_dir, tmp_path, job, column
):
    job(large, sample_dir, tmp_path)
    partitions = [
        pq.read_table(path)[column].to_pylist()
        for path in sorted(data_file_mtimes(tmp_path))
    ]
    values = [value for partition in partitions for value in partition]
    assert len(partitions) > 1 and values == sorted(values)
