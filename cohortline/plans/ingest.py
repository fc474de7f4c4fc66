"""Jobs that ingest, validate and update the subject table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.expressions import text, with_exprs
from cohortline.operators.audit import audit_domains, audit_rules
from cohortline.operators.cleaning import (
    nullify_invalid,
    count_nulls,
    fill_with_medians,
)
from cohortline.operators.merge import (
    key_range_predicate,
    merge_versions,
    upsert_changes,
    winners,
)
from cohortline.operators.ordered import latest
from cohortline.sources.delimited import STATUS_OK, parse_lines
from cohortline.sources.ledger import new_files
from cohortline.sources.tables import (
    conform_to_schema,
    schema_to_ddl,
    publish,
    create_local_df,
)
from cohortline.sources.versions import VersionedTable
from cohortline.sources.workspace import resolve_output_dir, persisted
from cohortline.study.kidney import COLUMNS, STUDY
from cohortline.study.row_rules import CLINICAL_LABELS, CONSISTENCY_RULES, DOMAINS
from cohortline.study.tables import (
    RECORD_VERSION_COLUMNS,
    SCHEMAS,
    to_update_records,
    read_raw_table,
    read_subjects,
    read_table,
    table_path,
)

_NON_IMPUTED_COLUMNS = ("is_runner", "diabetes_risk", "ckd_risk")


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subjects with the declared schema, converting NaN and infinities to null.

    Raises an error naming the column if one is missing.
    """
    return read_subjects(spark, data_dir)


def text_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse comma-separated study records and quarantine lines that do not match the schema.

    Writes the ``accepted`` and ``quarantine`` tables and returns their union with each line's
    status. Quarantined rows keep their source location and raw text so the sender can fix them.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    lines = parse_lines(
        read_table(spark, data_dir, "intake_lines"), "raw_line", COLUMNS
    )
    is_accepted = f"status = {text(STATUS_OK)}"
    lineage_cols = ["line_id", "file_name", "line_no"]
    rejected_text = f"if({is_accepted}, NULL, raw_line) AS raw_line"
    with persisted(
        lines.selectExpr(*lineage_cols, rejected_text, "status", *COLUMNS)
    ) as parsed:
        accepted = parsed.filter(is_accepted).selectExpr("line_id", *COLUMNS)
        rejected = parsed.filter(f"NOT {is_accepted}").selectExpr(
            *lineage_cols, "raw_line", "status"
        )
        accepted = publish(accepted, target_dir, "accepted")
        rejected = publish(rejected, target_dir, "quarantine")
    return accepted.selectExpr(
        "line_id", f"{text(STATUS_OK)} AS status", *COLUMNS
    ).unionByName(rejected.select("line_id", "status"), allowMissingColumns=True)


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, non-finite, valid and invalid values of every study column."""
    return audit_domains(read_raw_table(spark, data_dir, "subjects"), DOMAINS)


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List subjects whose distance, race level or clinical labels violate a consistency rule."""
    return audit_rules(read_subjects(spark, data_dir), "subject_id", CONSISTENCY_RULES)


def clean_subjects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing and invalid measures, and write ``cleaned_subjects``.

    Uses the lower median per ``is_runner`` group, computed on the training set to avoid leakage.
    Missing obesity and hypertension labels are then derived from the measures. ``is_runner`` and
    the two risk labels are never imputed. ``n_gaps`` counts each row's missing or invalid values,
    and ``n_filled`` counts those that were filled.
    """
    validated = nullify_invalid(read_subjects(spark, data_dir), DOMAINS)
    train = validated.filter(STUDY.split.is_train("subject_id"))
    measures = [
        name
        for name in COLUMNS
        if name not in (*_NON_IMPUTED_COLUMNS, *CLINICAL_LABELS)
    ]
    null_count = count_nulls(list(COLUMNS))
    imputed = fill_with_medians(
        with_exprs(validated, {"n_gaps": null_count}), train, "is_runner", measures
    )
    labels = {
        name: f"coalesce({name}, {rule})" for name, rule in CLINICAL_LABELS.items()
    }
    cleaned = with_exprs(imputed, labels).selectExpr(
        "*", f"n_gaps - {null_count} AS n_filled"
    )
    return publish(cleaned, resolve_output_dir(spark, output_dir), "cleaned_subjects")


def merge_subject_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, corrected and withdrawn records into the cohort and return the active subjects.

    The first run does a full load of ``cohort``, seeded from ``subjects``. Later runs read only new
    or changed feed files and write only records that become a subject's latest version, ordered by
    ``recorded_at``, then ``update_id``. Withdrawals are kept as tombstones so late-arriving older
    records cannot undo them. Use ``read_merged_cohort`` to read the current snapshot.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    cohort, ledger = (
        VersionedTable(spark, f"{target_dir}/{name}")
        for name in ("cohort", "cohort_files")
    )
    schema = SCHEMAS["subject_updates"]
    with new_files(table_path(data_dir, "subject_updates"), ledger) as updates:
        if updates is not None:
            _upsert_subjects(
                spark, data_dir, conform_to_schema(updates, schema), cohort
            )
        elif not cohort.versions():
            _upsert_subjects(
                spark,
                data_dir,
                create_local_df(spark, [], schema_to_ddl(schema)),
                cohort,
            )
    cohort.compact(cohort.next_version() - 1, "subject_id", _get_latest_records)
    return read_merged_cohort(spark, target_dir)


def _get_latest_records(versions: DataFrame) -> DataFrame:
    return latest(versions, ["subject_id"], RECORD_VERSION_COLUMNS)


def _upsert_subjects(
    spark: SparkSession, data_dir: str, feed: DataFrame, cohort: VersionedTable
) -> None:
    version = cohort.next_version()
    history = cohort.history(before=version)
    with persisted(_get_latest_records(feed.drop("received_at"))) as incoming:
        if history is None:
            subjects = to_update_records(read_table(spark, data_dir, "subjects"))
            changes = merge_versions(
                subjects, incoming, "subject_id", RECORD_VERSION_COLUMNS
            )
        else:
            pruned_history = history.filter(key_range_predicate(incoming, "subject_id"))
            changes = winners(
                pruned_history,
                incoming,
                "subject_id",
                RECORD_VERSION_COLUMNS,
                incoming.count(),
            )
        cohort.write(version, changes)


def read_merged_cohort(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the active subjects written by ``merge_subject_updates``. Safe to call while it runs."""
    snapshot, *deltas = VersionedTable(spark, f"{output_dir}/cohort").parts()
    if deltas:
        changes = reduce(DataFrame.unionByName, deltas)
        snapshot = upsert_changes(
            snapshot, changes, "subject_id", RECORD_VERSION_COLUMNS
        )
    return snapshot.filter("NOT withdrawn").selectExpr(
        "subject_id", "update_id", "site_id", *COLUMNS
    )
