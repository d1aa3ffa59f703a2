"""Full refresh of one season: extract, create, copy, insert and test.

Each task overwrites its own output and writes a completion marker. An interrupted run can therefore
resume at the first task without a marker, regardless of any partial output from that task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.plans import extract, load, update
from starplay.quality.checks import TEST_REPORT, data_tests, get_first_failure_message
from starplay.schemas import (
    GAME_KEYS,
    PBP_DOCS,
    PLAY_BY_PLAY,
    SCHEDULE_DOCS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)
from starplay.session import run_concurrently
from starplay.sources import files
from starplay.sources.csv_files import read_csv
from starplay.sources.tables import read_bodies, read_table
from starplay.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TASKS = ("extract", "create", "copy", "insert_fact", "insert_dimensions", "test")


@dataclass(frozen=True)
class SeasonRefresh:
    """The tasks of a refresh. A scheduler may also call them individually, in TASKS order."""

    season: int
    input_dir: str
    warehouse: Warehouse

    def extract(self) -> None:
        """Write the season's teams, players, schedule and plays as CSV."""
        spark = self.warehouse.spark
        season_filter = F.col("season") == self.season
        dimension_tasks = (
            partial(
                extract.write_list,
                self.warehouse,
                dataset,
                read_table(spark, self.input_dir, dataset.source).filter(season_filter),
            )
            for dataset in (
                extract.TEAM_DATASET,
                extract.PLAYER_DATASET,
                extract.SCHEDULE_DATASET,
            )
        )
        plays_task = partial(
            extract.write_plays,
            self.warehouse,
            read_table(spark, self.input_dir, SCHEDULE_DOCS).filter(season_filter),
            read_bodies(spark, self.input_dir, PBP_DOCS).filter(season_filter),
        )
        run_concurrently(spark, plays_task, *dimension_tasks)

    def create(self) -> None:
        """Drop and recreate the four staging and the four final tables."""
        self.warehouse.recreate([*STAGING_TABLES, *STAR_TABLES])

    def copy(self) -> None:
        """Copy the CSV folders into staging. Unparseable dates such as TBD become null."""

        def copy_to_staging(table: Table) -> None:
            csv_dir = extract.get_csv_dir(self.warehouse, table)
            df = read_csv(
                self.warehouse.spark, csv_dir, table.columns, lenient=["game_date"]
            )
            self.warehouse.overwrite(table, df)

        run_concurrently(
            self.warehouse.spark,
            *(partial(copy_to_staging, table) for table in STAGING_TABLES),
        )

    def insert_fact(self) -> None:
        run_concurrently(
            self.warehouse.spark,
            partial(load.fill_fact, self.warehouse, self.warehouse.root),
            partial(update.start_from_extract, self.warehouse),
        )

    def insert_dimensions(self) -> None:
        load.insert_dimensions(self.warehouse, self.warehouse.root, replace=True)

    def test(self) -> None:
        """Run the four data tests and store their report."""
        self.warehouse.overwrite(
            TEST_REPORT, data_tests(self.warehouse.spark, self.warehouse.root)
        )

    def _record(self, resume: bool) -> str:
        """Get or create this run's marker directory. Only the latest run can be resumed."""
        runs = files.list_names(self.warehouse.spark, f"{self.warehouse.root}/_runs")
        latest_run = max(runs, default="0")
        run_number, _, season = latest_run.partition("-season-")
        is_incomplete = not self.warehouse.is_marked(f"_runs/{latest_run}/{TASKS[-1]}")
        if resume and is_incomplete and season == str(self.season):
            return f"_runs/{latest_run}"
        run_dir = f"_runs/{int(run_number) + 1:09d}-season-{self.season}"
        self.warehouse.mark(f"{run_dir}/started")
        return run_dir

    def run(self, resume: bool = False, stop_after: str = TASKS[-1]) -> list[str]:
        """Run the pending tasks up to and including ``stop_after``, and return their names."""
        tasks = TASKS[: TASKS.index(stop_after) + 1]
        run_dir = self._record(resume)
        pending = [
            task for task in tasks if not self.warehouse.is_marked(f"{run_dir}/{task}")
        ]
        for task in pending:
            log.info("Season %s: %s", self.season, task)
            getattr(self, task)()
            self.warehouse.mark(f"{run_dir}/{task}")
        return pending


def refresh(
    spark: SparkSession,
    season: int,
    input_dir: str,
    warehouse_dir: str,
    resume: bool = False,
) -> str | None:
    """Overwrite the warehouse with one season and return the first test failure message, if any.

    With ``resume``, an interrupted refresh of the same season skips its completed tasks.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    SeasonRefresh(season, input_dir, warehouse).run(resume)
    failure = get_first_failure_message(warehouse.read(TEST_REPORT))
    if failure:
        log.warning("Season %s: %s", season, failure)
    return failure


def season_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, season: int = 2019
) -> DataFrame:
    """Build a warehouse from one season's documents and return the fact table.

    Existing warehouse contents are overwritten. A failed data test is logged and recorded in
    ``test_report``, but the rows are still returned so that the failure can be investigated.
    """
    warehouse = Warehouse.at(spark, out_dir)
    refresh(spark, season, data_dir, warehouse.root)
    return warehouse.read(PLAY_BY_PLAY)


def season_refresh_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, season: int = 2020
) -> DataFrame:
    """Simulate failure recovery: interrupt a refresh twice, resume it, and count the loaded rows.

    Returns each game's ``plays`` and ``distinct_keys``, which match those of an uninterrupted run.
    """
    warehouse = Warehouse.at(spark, out_dir)
    for stop_after in ("extract", "insert_fact"):
        SeasonRefresh(season, data_dir, warehouse).run(
            resume=True, stop_after=stop_after
        )
    refresh(spark, season, data_dir, warehouse.root, resume=True)
    plays_by_game = warehouse.read(PLAY_BY_PLAY).groupBy(*GAME_KEYS)
    return plays_by_game.agg(
        F.count("*").alias("plays"), F.count_distinct("pk_id").alias("distinct_keys")
    )
