"""Command-line interface: list jobs, run a job or a custom study, or score with saved models."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortline.jobs import JOBS
from cohortline.session import get_spark_session
from cohortline.sources.tables import publish
from cohortline.sources.workspace import scratch_scope
from cohortline.study.definition import study_from_toml
from cohortline.study.kidney import STUDY
from cohortline.study.runner import run_study
from cohortline.study.saved_models import score_table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose")

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument("--output", required=True, help="the folder to write to")
    run.add_argument(
        "--models", help="saved models to use, for the jobs that can skip fitting"
    )
    run.set_defaults(action=_run_job)

    study = subparsers.add_parser(
        "study", help="run your own study on any table of subjects"
    )
    study.add_argument("definition", type=Path, help="the study's TOML file")
    study.set_defaults(action=_run_study)

    score = subparsers.add_parser(
        "score", help="score any table of subjects with saved models"
    )
    score.add_argument("models", help="the folder of the saved models")
    score.add_argument(
        "--definition", type=Path, help="the TOML file, if the study is your own"
    )
    score.add_argument(
        "--key", help="the table's id column, if it differs from the study's"
    )
    score.set_defaults(action=_score)

    for command in (study, score):
        command.add_argument(
            "--table", required=True, help="the file or folder of the table"
        )
        command.add_argument(
            "--format", default="parquet", help="its format: orc, csv, json, ..."
        )
        command.add_argument("--output", required=True, help="the folder to write to")
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    if options.models and "models_dir" not in job_params:
        raise SystemExit(f"{options.job} takes no saved models")
    model_kwargs = {"models_dir": options.models} if options.models else {}
    if "output_dir" in job_params:
        return job(spark, options.data, options.output, **model_kwargs)
    return publish(
        job(spark, options.data, **model_kwargs), options.output, options.job
    )


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    study = study_from_toml(options.definition.read_text("utf-8"))
    df = spark.read.load(options.table, format=options.format, header=True)
    return run_study(df, study, options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    study = (
        study_from_toml(options.definition.read_text("utf-8"))
        if options.definition
        else STUDY
    )
    df = spark.read.load(options.table, format=options.format, header=True)
    return score_table(df, study, options.models, options.output, options.key)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its output."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    else:
        with scratch_scope(spark := get_spark_session()):
            options.action(spark, options).show(truncate=False)


if __name__ == "__main__":
    main()
