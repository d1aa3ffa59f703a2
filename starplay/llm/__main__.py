"""Run one corpus job and save its result: ``python -m starplay.llm JOB DATA SAVE``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from starplay.llm import jobs
from starplay.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.simhash_groups,
    jobs.embedding_duplicates,
    jobs.repeated_passages,
    jobs.bpe_round_trips,
    jobs.packed_pieces,
    jobs.token_file_contents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "starplay.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("data", help="folder that holds the job's tables")
        subparser.add_argument("save", help="new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
