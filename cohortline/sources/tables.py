"""Schema enforcement and helpers for creating and writing tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortline.functions.numeric import finite_or_null

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

FLOATING_TYPES = ("float", "double")


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns declared in its schema."""


def schema_to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that ``df`` is missing."""
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in input_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"the input lacks the declared columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the declared columns by name, in schema order, and cast them to the declared types.

    NaN and infinite values are normalized to null, so downstream steps handle only one kind of
    missing value. No rows are dropped and no other values change. Supports batch and streaming input.
    """
    require_columns(df, schema)
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            f"{_build_cast_expr(name, source_types[name.lower()], dtype.lower())} AS {name}"
            for name, dtype in schema.items()
        )
    )


def _build_cast_expr(column: str, source_type: str, target_type: str) -> str:
    if source_type in FLOATING_TYPES:
        return f"CAST({finite_or_null(column)} AS {target_type})"
    if target_type in FLOATING_TYPES:
        return finite_or_null(f"CAST({column} AS {target_type})")
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        # A plain cast would use the session time zone instead of UTC.
        return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({column}) * INTERVAL '0.000001' SECOND"
    return f"CAST({column} AS {target_type})"


def publish(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``output_dir/table_name`` and read it back.

    Overwrites any existing output at that path, including partial output from an interrupted run.
    """
    path = f"{output_dir}/{table_name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a summary with fixed rows still emits them for empty input."""
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row_df, allowMissingColumns=True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model coefficients.

    Converting via Arrow embeds the rows in the query plan, so reading them needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
