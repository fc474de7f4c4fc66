"""Schemas and readers for the kidney study's input tables.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortline.sources.tables import Schema, conform_to_schema
from cohortline.study.kidney import COLUMNS, OUTCOMES, STUDY

_NON_SCREENING_COLUMNS = ("weekly_km", "waist_cm", *OUTCOMES)

SCHEMAS: dict[str, Schema] = {
    "subjects": {
        "subject_id": "bigint",
        "site_id": "bigint",
        "recorded_at": "timestamp_ntz",
        **COLUMNS,
    },
    "subject_updates": {
        "update_id": "bigint",
        "subject_id": "bigint",
        "site_id": "bigint",
        "recorded_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **COLUMNS,
    },
    "screenings": {
        "screening_id": "bigint",
        **{
            name: dtype
            for name, dtype in COLUMNS.items()
            if name not in _NON_SCREENING_COLUMNS
        },
        "waist_base": "double",
        "dbp_base": "double",
        "diabetes_offset": "double",
        "ckd_offset": "double",
    },
    "outside_scores": {
        "score_id": "bigint",
        "subject_id": "bigint",
        "scorer": "string",
        "scored_at": "timestamp_ntz",
        "score": "double",
    },
    "intake_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    "sites": {"site_id": "bigint", "site_name": "string", "area": "string"},
}

# Version ordering columns for records (per subject) and scores (per scorer and subject).
RECORD_VERSION_COLUMNS = ("recorded_at", "update_id")
SCORE_VERSION_COLUMNS = ("scored_at", "score_id")

VALID_SCORE = "score >= 0 AND score <= 1"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without applying its declared schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table, or only the given columns, and conform it to its declared schema."""
    schema = SCHEMAS[name]
    return conform_to_schema(
        read_raw_table(spark, data_dir, name), {c: schema[c] for c in columns or schema}
    )


def read_subjects(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the key, the study columns and any ``extra_columns`` from the subjects table."""
    return read_table(spark, data_dir, "subjects", *STUDY.schema, *extra_columns)


def read_prefiltered_subjects(
    spark: SparkSession, data_dir: str, conditions: Iterable[str]
) -> DataFrame:
    """Like ``read_subjects``, but skip most rows that match none of the numeric ``conditions``.

    Cleaning a double column prevents Parquet predicate pushdown, so the raw columns are filtered
    first. NaN and infinite values can pass this filter, so callers must reapply their conditions.
    """
    raw_df = read_raw_table(spark, data_dir, "subjects")
    if STUDY.schema.items() <= set(raw_df.dtypes):
        raw_df = raw_df.filter(
            " OR ".join(f"({condition})" for condition in conditions)
        )
    return conform_to_schema(raw_df, STUDY.schema)


def read_cohort(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the subjects and add the study's derived columns."""
    return STUDY.enrich(read_subjects(spark, data_dir, *extra_columns))


def to_update_records(subjects: DataFrame) -> DataFrame:
    """Convert subjects to update feed records. Their null ``update_id`` ranks lowest in ties."""
    return subjects.selectExpr("*", "bigint(NULL) AS update_id", "false AS withdrawn")
