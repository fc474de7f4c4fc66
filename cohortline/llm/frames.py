"""Shared DataFrame helpers for corpus operators: selecting texts and joining results back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.expressions import with_exprs
from cohortline.operators.merge import broadcast_if_small
from cohortline.sources.tables import require_columns
from cohortline.sources.workspace import stored

MAX_ID = 2**63 - 1

VALID_TEXT = "make_valid_utf8(string(text))"

ROW_TYPE = "struct<id: bigint, digest: bigint>"
ROW_KEY = f"struct(coalesce(bigint(doc_id), {MAX_ID}) AS id, xxhash64({VALID_TEXT}) AS digest)"
"""Join key that identifies a document after a shuffle, even if its id is null or not unique.

Keys sort by id, with nulls last. The digest is 64-bit because millions of texts may have no id.
"""


def texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select only the id and text columns, replacing invalid UTF-8 with U+FFFD."""
    require_columns(docs, [key, "text"])
    return docs.selectExpr(f"bigint({key}) AS {key}", f"{VALID_TEXT} AS text")


def texts_with_row_key(docs: DataFrame) -> DataFrame:
    """Return the output of ``texts`` with ``ROW_KEY`` added as the ``row`` column."""
    return texts(docs).selectExpr("*", f"{ROW_KEY} AS row")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_text(docs: DataFrame, text_expr: str) -> DataFrame:
    """Replace ``text`` with an expression, and update the integer ``n_chars`` column if present."""
    updated = with_exprs(docs, {"text": text_expr})
    if (dtype := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        return with_exprs(
            updated, {"n_chars": f"coalesce(CAST(length(text) AS {dtype}), n_chars)"}
        )
    return updated


def join_decisions(docs: DataFrame, key: str, decisions: DataFrame) -> DataFrame:
    """Join each row of ``decisions`` to one document, matching its first column to ``key``.

    Documents are first deduplicated on the ``key`` expression, sharing one shuffle with the join.
    That requires both join keys to have exactly the same type, including field nullability.
    """
    key_col = decisions.schema[0].name
    key_type = decisions.schema[0].dataType.simpleString()
    deduped = with_exprs(docs, {key_col: f"CAST({key} AS {key_type})"}).dropDuplicates(
        [key_col]
    )
    return deduped.join(decisions, key_col).drop(key_col)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the documents whose ``ROW_KEY`` appears in the ``row`` column of ``exclusions``."""
    key = unique_column_name(docs, "row")
    keys = stored(exclusions.selectExpr(f"row AS {key}").distinct())
    return docs.join(
        broadcast_if_small(keys, keys.count()), expr(f"{ROW_KEY} = {key}"), "anti"
    )
