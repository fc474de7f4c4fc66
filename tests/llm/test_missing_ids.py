"""Test that documents with null ids are distinguished by text, even when 32-bit hashes collide."""

import pytest

from cohortline.llm.mixing import MixConfig, mix
from cohortline.llm.simhash import drop_near_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm import made_up


@pytest.fixture(scope="module")
def look_alikes(choppy):
    """Return two unrelated synthetic documents with null ids and the same 32-bit text hash."""
    collision = (
        choppy.range(400_000)
        .selectExpr("md5(string(id)) AS text", "hash(text) AS short")
        .groupBy("short")
        .agg({"text": "collect_set"})
        .toDF("short", "texts")
        .filter("size(texts) = 2")
        .first()
    )
    schema = f"{made_up.DOCUMENTS_SCHEMA}, source string"
    return made_up.table(
        choppy, [(None, text, None) for text in collision.texts], schema
    )


def test_deduplication_keeps_both_documents_on_hash_collision(look_alikes):
    assert collect_sorted_rows(
        drop_near_duplicates(look_alikes), "text"
    ) == collect_sorted_rows(look_alikes, "text")


def test_mix_keeps_both_documents_on_hash_collision(look_alikes):
    assert collect_sorted_rows(
        mix(look_alikes, MixConfig(weights=(1,))), "text"
    ) == collect_sorted_rows(look_alikes, "text")
