"""Tests for writing, reading and validating CSV files. The corrupt records are synthetic."""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import timezone

import pytest

from starplay.cli import main
from starplay.plans.bulk_copy import BadRecordError, copy_plays_to_staging
from starplay.plans.extract import (
    extract_players,
    extract_plays,
    extract_schedule,
    extract_teams,
)
from starplay.quality.deliveries import csv_load_errors, stale_csv_objects
from starplay.schemas import CSV_OBJECTS, STAGING_TABLES, STAGING_PBP, STAGING_PLAYERS
from starplay.sources.csv_files import read_csv, write_csv
from starplay.sources.landing import read_source_records, read_lines
from starplay.sources.tables import read_table
from tests.builders import csv_object, make_table_df, write_table
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    data_file_mtimes,
    max_partition_rows,
    stored,
)

_TEXT_FRAGMENTS = [
    "a",
    "é",
    "𝒜",
    " ",
    "\t",
    ",",
    '"',
    "'",
    "\\",
    "\n",
    "\r",
    "\r\n",
    "#",
    "null",
    "\\N",
]
_TEXT_FRAGMENTS += ['\0"', "\uffff"]


def random_players(count: int) -> list[dict]:
    rng = random.Random(5)
    return [
        {
            column: "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, 4))) or None
            for column in STAGING_PLAYERS.columns
        }
        for _ in range(count)
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    players_df = make_table_df(
        spark, STAGING_PLAYERS, [*random_players(300), {"jersey": "x" * 100_000}, {}]
    )
    write_csv(players_df, str(tmp_path / "csv"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "csv"), STAGING_PLAYERS.columns), players_df
    )


@pytest.mark.parametrize("job", [extract_schedule, extract_players, extract_teams])
@pytest.mark.parametrize("folders", [["season"], ["season", "league"]])
def test_extract_files_match_returned_rows(spark, awkward_dir, tmp_path, job, folders):
    result_df = job(spark, awkward_dir, tmp_path, file_per_league="league" in folders)
    # A partition path cannot represent an empty string, so it is read back as null.
    expected_df = result_df.replace("", None, "league").select(
        *result_df.columns[2:], *folders
    )
    (extract_dir,) = (tmp_path / "csv").iterdir()
    assert_rows_equal(
        read_csv(spark, str(extract_dir), dict(expected_df.dtypes)), expected_df
    )


def test_play_extract_files_match_returned_rows(spark, awkward_dir, tmp_path):
    result_df = extract_plays(spark, awkward_dir, tmp_path, file_per_game=True)
    columns = {**STAGING_PBP.columns, "game_id": "string"}
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/csv/PlayByPlay", columns),
        result_df.select(*columns),
    )


@pytest.mark.parametrize("as_files", [False, True])
def test_parses_records_written_by_stdlib_csv(large, tmp_path, as_files):
    records = [tuple(row.values()) for row in random_players(300)] + [
        ("a\uffffb",) * 16 + (",\0",)
    ]
    (tmp_path / "Players").mkdir()
    for key, line_ending in {"Players/unix": "\n", "Players/windows": "\r\n"}.items():
        buffer = io.StringIO()
        buffer.write(f'"a header that opens a quote{line_ending * 2}')
        csv.writer(buffer, lineterminator=line_ending).writerows(records)
        if as_files:
            (tmp_path / key).write_bytes(buffer.getvalue().encode())
        else:
            write_table(tmp_path, CSV_OBJECTS, [csv_object(key, buffer.getvalue())])
    large.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    parsed_df = read_source_records(large, tmp_path, STAGING_PLAYERS)
    expected = [
        (record_number, *record, None)
        for record_number, record in enumerate(records, 1)
    ]
    assert_rows_equal(parsed_df.drop("object_key"), expected * 2)
    assert not as_files or max_partition_rows(parsed_df) < len(records)


@pytest.mark.parametrize(
    "record", ["a,G1,1,12.5,0,1,p,t", "a,G1,1,0,0,1,p", "a,G1,1,0,0,1,p,t,x"]
)
def test_strict_reader_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "game.csv").write_text(f"a,b,c,d,e,f,g,h\n{record}\n")
    with pytest.raises(Exception, match="needs type int|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), STAGING_PBP.columns).collect()


def test_bad_record_rejects_entire_file(spark, tmp_path):
    valid_record = '"Two,\nlines",G1,1,12.0,-3,1,p,t\n'
    bodies = {
        "sound": f"h\n{valid_record}\n{valid_record}",
        "header only": "h\n",
        "bad number": f"h\n{valid_record}a,G1,1,1e3,0,1,p,t\nshort\n",
        "unclosed": f'h\n{valid_record}a,G1,1,0,0,1,p,"t\n',
    }
    objects = [csv_object(f"PlayByPlay/{name}", body) for name, body in bodies.items()]
    write_table(tmp_path, CSV_OBJECTS, objects)
    staged_df = copy_plays_to_staging(spark, tmp_path, tmp_path / "out")
    assert_rows_equal(
        staged_df, [("Two,\nlines", "G1", "1", 12, -3, "1", "p", "t")] * 2
    )
    assert_rows_equal(
        stored(spark, tmp_path / "out", "staging_pbp_rejected_files"),
        [
            ("PlayByPlay/bad number", 2, "integer", 2),
            ("PlayByPlay/unclosed", 2, "field_count", 1),
        ],
    )


@pytest.mark.parametrize(
    "job", [copy_plays_to_staging, csv_load_errors, stale_csv_objects]
)
def test_directory_source_matches_csv_objects_table(spark, awkward_dir, tmp_path, job):
    landing_dir = tmp_path / "a delivery+1"
    for key, written_at, body in read_table(spark, awkward_dir, CSV_OBJECTS).collect():
        path = landing_dir / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
        os.utime(path, (0, written_at.replace(tzinfo=timezone.utc).timestamp()))
    assert_matches_reference_sql(job(spark, landing_dir), job, awkward_dir)


def test_files_under_other_prefixes_are_not_opened(spark, tmp_path):
    for key in ("Players/a 100%+.csv", "Teams/gone.csv"):
        (tmp_path / key).parent.mkdir()
        (tmp_path / key).write_text("header\nrecord\n")
    lines_df = read_lines(spark, tmp_path, "Players/")
    (tmp_path / "Teams/gone.csv").unlink()
    assert_rows_equal(
        lines_df.select("object_key").distinct(), [("Players/a 100%+.csv",)]
    )


def test_missing_source_raises_instead_of_truncating_staging(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="PlayByPlay"):
        copy_plays_to_staging(spark, tmp_path)


def test_strict_copy_accepts_directory_prefix_or_file_and_raises_on_bad_record(
    spark, tmp_path
):
    (tmp_path / "games").mkdir()
    for name, locx in {"2018-a": 1, "2018-b": 2, "2019-a": "x"}.items():
        (tmp_path / "games" / name).write_text(f"h\nplay,G1,1,{locx},0,1,p,t\n")
    out_dir = tmp_path / "out"
    for source, expected_locx in {
        f"{tmp_path}/games/2018": [1, 2],
        "games/2018-b": [2],
    }.items():
        staged_df = copy_plays_to_staging(spark, tmp_path, out_dir, source, strict=True)
        assert sorted(row.locx for row in staged_df.collect()) == expected_locx
    with pytest.raises(BadRecordError, match="record 1 of games/2019-a"):
        copy_plays_to_staging(spark, tmp_path, out_dir, "games/", strict=True)
    with pytest.raises(FileNotFoundError):
        copy_plays_to_staging(spark, tmp_path, out_dir, "games/2020")
    assert stored(spark, out_dir, "staging_pbp").count() == 1


def test_bulk_copy_aborts_on_bad_record_until_file_is_excluded(spark, tmp_path, capsys):
    format_team = "t,True,,,{},,,\n".format
    out_dir = tmp_path / "out"
    bodies = {
        "PlayByPlay/game": "h\nplay,G1,1,0,0,1,p,t\n",
        "clubs/good": f"h\n{format_team('OWL')}",
        "clubs/bad": f"h\n{format_team('OWL')}{format_team('OWLS')}",
        "Schedule/all": "h\n1,G1,2020-01-01,,,\n",
    }
    write_table(tmp_path, CSV_OBJECTS, [csv_object(*item) for item in bodies.items()])

    def run_copy(*options: str) -> tuple[int, list[int]]:
        path_args = "--data", str(tmp_path), "--warehouse", str(out_dir)
        exit_code = main(["copy", *path_args, "--teams", "clubs/", *options])
        return exit_code, [
            read_table(spark, out_dir, table).count() for table in STAGING_TABLES
        ]

    assert run_copy() == (1, [1, 0, 0, 0])
    assert (
        "staging_teams was not loaded: record 2 of clubs/bad" in capsys.readouterr().err
    )
    mtimes_before = data_file_mtimes(out_dir / "staging_pbp.parquet")
    assert run_copy("--resume") == (1, [1, 0, 0, 0])
    assert run_copy("--exclude-rejected") == (0, [1, 1, 0, 1])
    assert data_file_mtimes(out_dir / "staging_pbp.parquet") == mtimes_before
    excluded_df = stored(spark, out_dir, "excluded_files")
    assert_rows_equal(excluded_df, [("staging_teams", "clubs/bad", 2, "length", 1)])
