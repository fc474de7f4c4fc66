"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the data directory. Stages
process full texts regardless of length. Null is treated as a regular id, language or source value.
Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortline.llm import decontamination, jobs, mixing, quality, secret_scan, simhash
from cohortline.sources.workspace import new_scratch_path, scratch_scope, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or abusive, and those with null text or no words."""
    model = quality.fit_quality_model(docs, jobs.read_ratings(spark, sf_dir))
    return quality.filter_by_quality(docs, model, jobs.GOOD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null texts remain null."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target size.

    Returns one row per document and epoch.
    """
    return mixing.mix(docs, jobs.DEFAULT_MIX)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is written to a Parquet directory named after it and read by the next stage.
    Existing output in ``output_dir`` raises an error and is never overwritten.
    """
    output_root = output_dir or new_scratch_path(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = stored(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
