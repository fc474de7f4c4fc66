"""Salted joins for tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode

from cohortline.functions.expressions import with_exprs

_SALTS_PER_PARTITION = 4


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return with_exprs(df, {"_salt": f"int(pmod(xxhash64({salt_by}), {num_salts}))"})


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which must have one row per join key, using salting.

    Each key's rows are spread across partitions by a hash of ``salt_by``. Lookup rows are
    replicated only for the salts that occur with their key, so rare keys add no overhead. ``df`` is
    scanned twice.
    """
    salted_df = _with_salt(df, salt_by)
    salts_df = salted_df.groupBy(*join_keys).agg(collect_set("_salt").alias("_salt"))
    replicated_df = lookup_df.join(salts_df, list(join_keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def with_group_min(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add ``least``, the minimum ``value_col`` per ``key_col``. Rows with a null key are dropped.

    Skewed keys are salted as in ``salted_lookup``.
    """
    salted_df = _with_salt(df, value_col)
    group_min_df = (
        salted_df.groupBy(key_col)
        .agg(F.min(value_col).alias("least"), collect_set("_salt").alias("_salt"))
        .withColumn("_salt", explode("_salt"))
    )
    return salted_df.join(group_min_df, [key_col, "_salt"]).drop("_salt")
