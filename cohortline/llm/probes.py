"""Match any number of queries or benchmark items against a corpus using broadcast blocks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortline.operators.ordered import running_totals
from cohortline.sources.tables import create_local_df
from cohortline.sources.workspace import new_scratch_path, scratch_scope, stored

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size.

    Each task holds several off-heap copies of a batch, and the broadcast block needs that memory.
    """
    original_size = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, original_size)


def scan_with_probe_blocks(
    corpus: DataFrame,
    probes: DataFrame,
    block_bytes: int,
    prepare: Callable[[DataFrame], Any],
    scan: Callable[[Any, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Match every row of ``corpus`` against the texts in ``probes`` without shuffling ``corpus``.

    The probes are split into blocks of at most ``block_bytes`` of text plus one row. ``prepare``
    converts a block to plain arrays, which are broadcast, and ``scan`` applies them per partition.
    Each block takes one pass over ``corpus``, and its result is written before the next pass.
    """
    spark = corpus.sparkSession
    output_dir = new_scratch_path(spark)
    sized_probes = probes.filter("text <> ''").selectExpr(
        "*", "xxhash64(*) AS _place", "octet_length(text) + 64 AS _bytes"
    )

    def scan_block(block_probes: DataFrame, path: str) -> str:
        block = spark.sparkContext.broadcast(prepare(block_probes))
        corpus.mapInArrow(
            lambda batches: scan(block.value, batches), schema
        ).write.parquet(path)
        block.destroy()
        return path

    with scratch_scope(spark), _limit_arrow_batch_size(spark):
        blocks = stored(
            running_totals(stored(sized_probes), [], "_place", ["_bytes"]).selectExpr(
                *probes.columns,
                f"(running__bytes - _bytes) DIV {block_bytes} AS _block",
            )
        )
        output_paths = [
            scan_block(
                blocks.filter(f"_block = {block_id}").drop("_block"),
                f"{output_dir}/{block_id}",
            )
            for (block_id,) in blocks.select("_block").distinct().collect()
        ]
    if not output_paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*output_paths)
