"""Jobs that run each corpus operator on the full tables in a data directory.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortline.llm.chat import format_chats
from cohortline.llm.decontamination import flag_contamination
from cohortline.llm.language import fit_language_model, identify_languages
from cohortline.llm.mixing import MixConfig, plan_mix
from cohortline.llm.quality import fit_quality_model, grade_documents
from cohortline.llm.search import SearchIndex
from cohortline.llm.secret_scan import PATTERNS, Scanner, find_secrets
from cohortline.llm.simhash import near_duplicate_groups
from cohortline.llm.suffix_dedup import remove_repeated_passages
from cohortline.llm.urls import Rule, classify_urls

JUNK, ABUSIVE, GOOD = range(3)
"""Document grades: unreadable, readable but toxic, and suitable for training."""

URL_RULES = (
    Rule("com", "/", allow=True),
    Rule("example.com", "/en/", allow=False),
    Rule("www.example.com", "/en/", allow=True),
    Rule("net", "/es/", allow=False),
    Rule("net", "/fr/", allow=False),
)

DEFAULT_MIX = MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the two binary labels into an ordinal ``grade``, or null if it is undetermined."""
    grade_expr = (
        f"CASE WHEN quality = 0 THEN {JUNK} WHEN quality = 1 AND toxic = 1 THEN {ABUSIVE}"
        f" WHEN quality = 1 AND toxic = 0 THEN {GOOD} END"
    )
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{grade_expr} AS grade"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 BM25 matches for the full text of every hundredth document."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    return SearchIndex.build(docs).search(queries, k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules and the templates learned from them."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with a loss mask over the assistant's turns."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labels and flag documents at least 50% likely to be good."""
    docs = read_table(spark, data_dir, "documents")
    return grade_documents(
        docs, fit_quality_model(docs, read_ratings(spark, data_dir)), GOOD
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document, cycling source weights through 1, 2 and 3."""
    return plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIX)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash known-pattern matches.

    Known patterns report the full match, so an assignment's span starts at the variable name.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = tuple(pattern.kind for pattern in PATTERNS)
    scanned = find_secrets(
        read_table(spark, data_dir, "documents"), Scanner(whole_matches=True)
    )
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(f'filter(secrets, s -> s.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a verbatim or paraphrased passage with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT ({_IS_HELD_OUT})"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score", "bits_per_byte"
    )
