"""Jobs that run a study end to end."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from cohortline.sources.workspace import resolve_output_dir
from cohortline.study.definition import study_from_toml
from cohortline.study.kidney import STUDY
from cohortline.study.runner import run_study
from cohortline.study.spec import Study
from cohortline.study.tables import read_raw_table


def study_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the kidney study, publish its reports, model results and export, and return a summary."""
    subjects_df = read_raw_table(spark, data_dir, "subjects")
    return run_study(subjects_df, STUDY, resolve_output_dir(spark, output_dir))


def custom_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study | None = None,
) -> DataFrame:
    """Run a user-defined study on the subjects, defaulting to the bundled hypertension study."""
    if study is None:
        definition_file = files("cohortline.study") / "hypertension.toml"
        study = study_from_toml(definition_file.read_text("utf-8"))
    subjects_df = read_raw_table(spark, data_dir, "subjects")
    return run_study(subjects_df, study, resolve_output_dir(spark, output_dir))
