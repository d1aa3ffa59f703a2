"""Test incremental updates after a full refresh, using synthetic documents."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import Mock

import pytest

from starplay.plans import update
from starplay.plans.refresh import refresh
from starplay.schemas import (
    GAME_KEYS,
    GAME_SCHEDULE,
    PBP_DOCS,
    PLAY_BY_PLAY,
    ROSTER_DOCS,
    SCHEDULE_DOCS,
)
from starplay.sources.warehouse import Warehouse
from tests.builders import (
    MADE_TWO,
    fetch,
    make_table_df,
    game_body,
    schedule_body,
    write_table,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    assert_unique_keys,
    get_query_plan,
)


def code(day: int) -> str:
    return f"202001{day:02d}/ASHELM"


def game(day: int, *play_counts: int) -> tuple:
    return code(day), date(2020, 1, day), *play_counts


def schedule(doc_id: int, **days: tuple[int, int]) -> dict:
    """Build a schedule fetch from a mapping of game ID to (game code day, game date day)."""
    games = [
        {"gid": game_id, "gcode": code(code_day), "gdte": f"2020-01-{date_day:02d}"}
        for game_id, (code_day, date_day) in days.items()
    ]
    return fetch(doc_id, schedule_body(games))


def plays(
    doc_id: int, game_id: str, day: int, count: int, last: str = "Game End"
) -> dict:
    body = game_body([{"de": MADE_TWO}] * (count - 1) + [{"de": last}], code=code(day))
    return fetch(doc_id, body, game_id=game_id)


def test_update_loads_live_corrected_and_rescheduled_games_without_duplicates(
    spark, tmp_path, warehouse, monkeypatch
):
    days = {
        name: (day, day)
        for day, name in enumerate(["done", "live", "fixed", "moved"], 1)
    }
    write_table(tmp_path, ROSTER_DOCS, [])
    write_table(tmp_path, SCHEDULE_DOCS, [schedule(1, **days, recoded=(5, 5))])
    finished = [
        plays(1, "done", 1, 11),
        plays(3, "fixed", 3, 13),
        plays(5, "recoded", 5, 15),
    ]
    in_progress = [plays(2, "live", 2, 3, MADE_TWO), plays(4, "moved", 4, 2, MADE_TWO)]
    write_table(tmp_path, PBP_DOCS, finished + in_progress)
    refresh(spark, 2019, tmp_path, warehouse.root)

    # The first game's new date conflicts with its game code, so its plays keep their original date.
    days |= {"done": (1, 20), "moved": (14, 14), "recoded": (15, 15)}
    write_table(tmp_path, SCHEDULE_DOCS, [schedule(2, **days)])
    newer_fetches = [
        plays(6, "live", 2, 21),
        plays(7, "fixed", 3, 12),
        plays(8, "moved", 14, 24),
    ]
    write_table(tmp_path, PBP_DOCS, [*newer_fetches, plays(0, "done", 1, 99)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "append_keyed", Mock(side_effect=SimulatedCrash))
        update.update_from_documents(spark, tmp_path, warehouse.root)

    changed = [game(2, 21), game(3, 12), game(14, 24), game(15, 15)]
    for expected in (changed, []):
        assert_rows_equal(
            update.update_from_documents(spark, tmp_path, warehouse.root), expected
        )
        assert_rows_equal(
            warehouse.read(PLAY_BY_PLAY).groupBy(*GAME_KEYS).count(),
            [game(1, 11), *changed],
        )
        write_table(tmp_path, PBP_DOCS, [fetch(9, None, game_id="live")])
    assert_unique_keys(warehouse.read(PLAY_BY_PLAY))
    schedule_df = warehouse.read(GAME_SCHEDULE).select("game_code")
    assert_rows_equal(schedule_df, [(code(day),) for day in (1, 2, 3, 14, 15)])


def test_update_prunes_season_partitions_without_new_documents(
    spark, tmp_path, warehouse, monkeypatch
):
    source = Warehouse.at(spark, tmp_path / "data")
    source.recreate([ROSTER_DOCS])
    checkpoint_spy = Mock(wraps=update.checkpoint)
    monkeypatch.setattr(update, "checkpoint", checkpoint_spy)
    for day, season in enumerate((2018, 2019), 1):
        fetches = schedule(day, **{f"g{day}": (day, day)}), plays(
            day, f"g{day}", day, 5
        )
        for table, row in zip((SCHEDULE_DOCS, PBP_DOCS), fetches):
            source.append(
                table, make_table_df(spark, table, [row | {"season": season}])
            )
        checkpoint_spy.reset_mock()
        loaded_df = update.update_from_documents(spark, source.root, warehouse.root)
        assert_rows_equal(loaded_df, [game(day, 5)])
    plans = "".join(
        get_query_plan(call.args[0]) for call in checkpoint_spy.call_args_list
    )
    filters = re.findall(r"_docs\.parquet\]\n(.*)", plans)
    assert filters and all(
        re.match(r"PartitionFilters: .*>= 2019", line) for line in filters
    )


def test_update_does_not_shuffle_document_bodies_regardless_of_game_count(
    large, tmp_path, warehouse, monkeypatch
):
    write_table(tmp_path, ROSTER_DOCS, [])
    write_table(tmp_path, SCHEDULE_DOCS, [schedule(1, first=(1, 1), last=(3, 3))])
    fetches = [
        plays(1, "first", 1, 4),
        plays(2, "unscheduled", 2, 5),
        plays(3, "last", 3, 6),
    ]
    write_table(tmp_path, PBP_DOCS, fetches)
    checkpoint_spy = Mock(wraps=update.checkpoint)
    monkeypatch.setattr(update, "checkpoint", checkpoint_spy)
    # Simulate a scan with enough splits for all cores, which is not repartitioned.
    monkeypatch.setattr(update, "spread", lambda df, key: df)
    loaded_df = update.update_from_documents(large, tmp_path, warehouse.root)
    assert_rows_equal(loaded_df, [game(1, 4), game(3, 6)])
    plans = "".join(
        get_query_plan(call.args[0]) for call in checkpoint_spy.call_args_list
    )
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\n(.*)", plans)
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)
