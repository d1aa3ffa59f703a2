"""Write-audit-publish: readers see the old or new star schema, never an invalid or partial load.

Each load is a release in its own directory under ``releases``. Publishing creates one empty marker
file under ``published``, so all four tables switch atomically and older releases stay readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.operators.combine import union_all
from starplay.plans.load import fill_fact
from starplay.quality.checks import MIN_PLAYS, count_key_violations
from starplay.schemas import DIMENSIONS, PLAY_BY_PLAY, STAR_TABLES
from starplay.session import run_concurrently
from starplay.sources import files
from starplay.sources.tables import read_table
from starplay.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Releases:
    """Manages the releases stored under the ``home`` warehouse's root directory."""

    home: Warehouse

    def _published(self) -> list[str]:
        return files.list_names(self.home.spark, f"{self.home.root}/published")

    def _release(self, name: str) -> Warehouse:
        return Warehouse(self.home.spark, f"{self.home.root}/releases/{name}")

    def current(self) -> Warehouse | None:
        """Return the most recently published release, or None if there is none."""
        markers = self._published()
        return self._release(markers[-1].partition("-")[2]) if markers else None

    def new_candidate(self) -> Warehouse:
        return self._release(uuid.uuid4().hex)

    def publish(self, release: Warehouse) -> None:
        """Make a release the current one. Republishing an older release rolls back to it."""
        version = int(max(self._published(), default="0").partition("-")[0]) + 1
        self.home.mark(f"published/{version:09d}-{release.root.rpartition('/')[2]}")


def build_candidate(candidate: Warehouse, staging_dir: str) -> None:
    """Build a star schema from staging only, keeping every staged dimension row for validation."""
    dimension_jobs = (
        partial(
            candidate.overwrite,
            table,
            read_table(candidate.spark, staging_dir, staging),
        )
        for table, staging in DIMENSIONS.items()
    )
    run_concurrently(
        candidate.spark, partial(fill_fact, candidate, staging_dir), *dimension_jobs
    )


def validate_candidate(candidate: Warehouse, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Return one validation result per table.

    Dimension keys must be non-null and unique, and the fact table must exceed ``min_plays`` rows.
    """
    results = {
        table.name: count_key_violations(candidate.read(table), table.key).withColumn(
            "passed", F.col("null_keys") + F.col("repeated_keys") == 0
        )
        for table in DIMENSIONS
    }
    results[PLAY_BY_PLAY.name] = candidate.read(PLAY_BY_PLAY).agg(
        F.count("*").alias("row_count"), (F.count("*") > min_plays).alias("passed")
    )
    return union_all(
        result.select(
            F.lit(name).alias("table_name"),
            F.col("row_count").alias("candidate_rows"),
            "passed",
        )
        for name, result in results.items()
    )


def publish_if_valid(releases: Releases, staging_dir: str) -> DataFrame:
    """Build and validate a candidate, publish it if all tables pass; return the saved report."""
    candidate = releases.new_candidate()
    build_candidate(candidate, staging_dir)
    report = candidate.save("test_report", validate_candidate(candidate))
    is_valid = report.filter(~F.col("passed")).isEmpty()
    if is_valid:
        releases.publish(candidate)
    return report.withColumn("published", F.lit(is_valid))


def gated_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a release from staging only if valid; report the row counts visible to readers.

    If nothing has been published yet, the star schema in ``data_dir`` becomes the first release.
    """
    releases = Releases(Warehouse.at(spark, out_dir))
    if releases.current() is None:
        initial_release = releases.new_candidate()
        initial_release.start_from(data_dir, STAR_TABLES)
        releases.publish(initial_release)
    report = publish_if_valid(releases, data_dir)
    current = releases.current()
    visible_counts = union_all(
        current.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("visible_rows")
        )
        for table in STAR_TABLES
    )
    return report.join(visible_counts, "table_name")
