"""Run a training-text job on a corpus folder, and save its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from ledgerlake.llm import jobs
from ledgerlake.session import build_session

JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.fluency_scores,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.benchmark_overlaps,
    jobs.secret_findings,
    jobs.packed_documents,
    jobs.packed_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="ledgerlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        cmd = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).partition("\n")[0]
        )
        cmd.add_argument(
            "--data", required=True, metavar="DIR", help="the corpus folder"
        )
        cmd.add_argument(
            "--out", required=True, metavar="DIR", help="a new folder for the result"
        )
        cmd.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
