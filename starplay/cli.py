"""The command line: one command per thing that a scheduler or an analyst starts.

A command ends with status 1 and a message at a bad record or a failed data test, so that a
scheduler can stop there.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from starplay.catalog import Job, get_default_options, jobs
from starplay.plans.bulk_copy import BadRecordError, BulkCopy
from starplay.plans.incremental import PERIOD_DAYS, append_staged_games, append_period
from starplay.plans.intake import ingest_landed_documents
from starplay.plans.publish import Releases
from starplay.plans.refresh import TASKS, SeasonRefresh
from starplay.plans.update import update_from_documents
from starplay.quality.checks import (
    MIN_PLAYS,
    TEST_REPORT,
    DataTestError,
    data_tests,
    raise_on_failure,
)
from starplay.schemas import STAGING_PBP, STAGING_SCHEDULE
from starplay.session import build_session
from starplay.sources.tables import read_table, register_views
from starplay.sources.warehouse import Warehouse


class UsageError(ValueError):
    """The arguments do not fit the command."""


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_job(name: str) -> Job:
    if name not in jobs():
        raise UsageError(f"there is no job {name!r}; the command 'jobs' lists them")
    return jobs()[name]


def _parse_option_value(default: object, text: str) -> int | str:
    """Read text as a value of the default's type."""
    if isinstance(default, bool):
        if text not in ("true", "false"):
            raise UsageError(f"expected true or false; got {text!r}")
        return text == "true"
    if isinstance(default, int):
        if not text.isdecimal():
            raise UsageError(f"expected a whole number; got {text!r}")
        return int(text)
    return text


def _parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, int | str]:
    """Read ``name=value`` texts as keyword arguments of the job."""
    accepted, options = get_default_options(job), {}
    for assignment in assignments:
        name, equals, value = assignment.partition("=")
        if not equals or name not in accepted:
            names = ", ".join(accepted) or "no options"
            raise UsageError(f"{job.__name__} takes {names}; got {assignment!r}")
        options[name] = _parse_option_value(accepted[name], value)
    return options


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)


def _report_test_results(report: DataFrame) -> None:
    raise_on_failure(report)
    print("All data tests passed.")


def _intake(args: argparse.Namespace) -> None:
    """Add newly landed JSON files to the document tables."""
    ingest_landed_documents(
        build_session(args.master), args.landing, args.data, args.since
    )


def _refresh(args: argparse.Namespace) -> None:
    """Replace the warehouse's contents by one season, and test them."""
    warehouse = Warehouse.at(build_session(args.master), args.warehouse)
    SeasonRefresh(args.season, args.data, warehouse).run(args.resume, args.stop_after)
    if args.stop_after == TASKS[-1]:
        _report_test_results(warehouse.read(TEST_REPORT))


def _update(args: argparse.Namespace) -> None:
    """Load newly finished or corrected games and the newest lists, and test the warehouse."""
    spark = build_session(args.master)
    appended = update_from_documents(
        spark, args.data, args.warehouse, args.period, args.run_date
    )
    print(f"Games appended: {appended.count()}")
    _report_test_results(data_tests(spark, args.warehouse))


def _append(args: argparse.Namespace) -> None:
    """Append the staged games that the fact lacks: all, or those of one period."""
    spark = build_session(args.master)
    warehouse = Warehouse.at(spark, args.warehouse)
    staged = read_table(spark, args.data, STAGING_PBP)
    schedule = read_table(spark, args.data, STAGING_SCHEDULE)
    if args.period:
        append_period(warehouse, staged, schedule, args.run_date, args.period)
    else:
        append_staged_games(warehouse, staged, schedule)


def _copy(args: argparse.Namespace) -> None:
    """Copy delivered CSV files into the four staging tables, and fail at a bad record."""
    warehouse = Warehouse.at(build_session(args.master), args.warehouse)
    copy = BulkCopy(
        warehouse, args.data, args.plays, args.players, args.teams, args.schedule
    )
    if args.exclude_rejected:
        copy.exclude_rejected()
    copy.run(resume=args.resume or args.exclude_rejected)


def _test(args: argparse.Namespace) -> None:
    """Run the four data tests on a loaded star."""
    _report_test_results(
        data_tests(build_session(args.master), args.data, args.min_plays)
    )


def _published(args: argparse.Namespace) -> None:
    """Print the folder of the star that gated_publish has last let through."""
    release = Releases(Warehouse.at(build_session(args.master), args.data)).current()
    if release is None:
        raise UsageError(f"nothing has been published in {args.data}")
    print(release.root)


def _run(args: argparse.Namespace) -> None:
    """Run any job by name, and show or save its result."""
    job = _get_job(args.job)
    options = _parse_job_options(job, args.set)
    _output_result(job(build_session(args.master), args.data, **options), args)


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over the four tables of a star."""
    spark = build_session(args.master)
    register_views(spark, args.data)
    _output_result(spark.sql(args.statement), args)


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs, or describe one."""
    if args.job:
        job = _get_job(args.job)
        options = [
            f"  --set {name}=  (default: {value})"
            for name, value in get_default_options(job).items()
        ]
        print(inspect.getdoc(job), "", *options, sep="\n")
    else:
        print(
            *(
                f"{name:32}{_get_docstring_summary(job)}"
                for name, job in jobs().items()
            ),
            sep="\n",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starplay", description="Basketball play-by-play on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, data_help: str | None) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=_get_docstring_summary(action)
        )
        added.set_defaults(action=action)
        if data_help:
            added.add_argument(
                "--data", required=True, help=f"folder that holds {data_help}"
            )
        return added

    intake = command(_intake, "the document tables")
    intake.add_argument("--landing", required=True, help="folder of the JSON files")
    intake.add_argument(
        "--since", type=datetime.fromisoformat, help="skip older files (UTC)"
    )

    refresh = command(_refresh, "the document tables")
    refresh.add_argument(
        "--season", type=int, required=True, help="the year in which it began"
    )
    refresh.add_argument(
        "--resume", action="store_true", help="go on with a stopped refresh"
    )
    refresh.add_argument("--stop-after", choices=TASKS, default=TASKS[-1])

    update = command(_update, "the document tables")
    append = command(_append, "the staging tables")
    for loader in (update, append):
        loader.add_argument(
            "--period", choices=PERIOD_DAYS, help="ends before the run date"
        )
        loader.add_argument("--run-date", type=date.fromisoformat, default=date.today())

    copy = command(_copy, "the delivered files")
    for name in ("plays", "players", "teams", "schedule"):
        copy.add_argument(f"--{name}", metavar="SOURCE", help="folder, prefix or file")
    copy.add_argument(
        "--resume", action="store_true", help="go on at the table that failed"
    )
    copy.add_argument(
        "--exclude-rejected", action="store_true", help="go on without its bad files"
    )
    for loader in (refresh, update, append, copy):
        loader.add_argument("--warehouse", required=True, help="folder to load into")

    test = command(_test, "the star")
    test.add_argument(
        "--min-plays", type=int, default=MIN_PLAYS, help="the fact needs more rows"
    )

    command(_published, "the releases")

    run = command(_run, "the job's input tables")
    run.add_argument("job")
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="job option"
    )
    sql = command(_sql, "the star")
    sql.add_argument("statement")
    for reader in (run, sql):
        reader.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        reader.add_argument(
            "--save", help="new folder for the whole result, as Parquet"
        )

    command(_jobs, None).add_argument("job", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starplay").setLevel(logging.INFO)
    try:
        args.action(args)
    except UsageError as error:
        parser.error(str(error))
    except (BadRecordError, DataTestError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
