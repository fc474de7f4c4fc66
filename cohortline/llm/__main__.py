"""Command-line interface: run a corpus operator on a data directory and write Parquet output."""

import argparse
import inspect
from collections.abc import Sequence

from cohortline.llm import jobs
from cohortline.session import get_spark_session
from cohortline.sources.workspace import scratch_scope, stored

JOBS = {
    job.__name__: job
    for job in (
        jobs.similar_documents,
        jobs.url_verdicts,
        jobs.passage_dedup,
        jobs.chat_examples,
        jobs.quality_grades,
        jobs.source_mix,
        jobs.secret_report,
        jobs.benchmark_contamination,
        jobs.near_duplicates,
        jobs.document_languages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its output. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="python -m cohortline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, help=inspect.getdoc(job))
        command.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        command.add_argument("--output", required=True, help="the folder to write to")
    options = parser.parse_args(argv)
    with scratch_scope(spark := get_spark_session()):
        stored(
            JOBS[options.job](spark, options.data), f"{options.output}/{options.job}"
        ).show()


if __name__ == "__main__":
    main()
