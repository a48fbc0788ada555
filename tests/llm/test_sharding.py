"""Test that shards are complete, balanced by byte size, clustered by metadata and deterministic."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from creditloom.llm.sharding import assign_shards, write_shards
from tests.llm import made_up


def test_shards_are_balanced_despite_source_and_text_skew(slicing_spark, rng):
    random_texts = [made_up.generate_text(rng, rng.randint(5, 30)) for _ in range(900)]
    texts = made_up.assign_random_ids(
        rng,
        [
            *made_up.EDGE_CASE_TEXTS,
            *random_texts,
            *random_texts[:1] * 450,
            *["twin"] * 5,
        ],
    )
    metadata = {
        "source": F.expr(
            "CASE WHEN doc_id % 2 = 0 THEN 'hot' WHEN doc_id % 5 > 0 THEN 'web' END"
        ),
        "weight": F.when(F.col("doc_id") % 7 == 0, math.nan).when(
            F.col("doc_id") > 9, 1.5
        ),
    }
    docs = made_up.make_dirty_documents(slicing_spark, texts).withColumns(metadata)
    actual = made_up.collect_by_id(
        assign_shards(docs, ["source", "weight", "size"], n_shards=7)
    )

    sizes = {doc_id: len((text or "").encode()) + 8 for doc_id, text in texts.items()}
    assert {doc_id: row.size for doc_id, row in actual.items()} == sizes
    shards = defaultdict(list)
    for doc_id in sorted(actual):
        shards[actual[doc_id].shard].append(actual[doc_id])
    assert sorted(shards) == list(range(7))
    for rows in shards.values():
        assert abs(sum(row.size for row in rows) - sum(sizes.values()) / 7) <= max(
            sizes.values()
        )
        assert [row.slot for row in rows] == list(range(len(rows)))
    assert len({actual[n].shard for n in texts if texts[n] == "twin"}) == 1


def test_grid_is_partitioned_into_quadrants_of_target_size(spark, out):
    docs = spark.range(64).selectExpr(
        "id AS doc_id",
        "lpad(string(id), 2, '0') AS text",
        "id % 8 AS x",
        "date_add(DATE '2020-01-01', int(id DIV 8)) AS day",
    )
    assignment = assign_shards(docs, ["x", "day"], target_bytes=160)
    quadrants = {n: 2 * (n % 8 >= 4) + (n >= 32) for n in range(64)}
    assert {row.doc_id: row.shard for row in assignment.collect()} == quadrants

    write_shards(docs, assignment, out)
    last_shard = spark.read.parquet(f"{out}/shard=3").collect()
    assert [(row.slot, row.doc_id) for row in last_shard] == list(
        enumerate(n for n in quadrants if quadrants[n] == 3)
    )


def test_handles_oversized_document_and_fewer_documents_than_shards(spark):
    docs = made_up.make_documents(spark, {1: "x" * 2_000_000, 2: None})
    actual = made_up.collect_by_id(assign_shards(docs, ["doc_id"], n_shards=4))
    assert (actual[1].size, actual[2].size, actual[2].text_crc32) == (2_000_008, 8, 0)
    slot_counts = Counter((row.shard, row.slot) for row in actual.values())
    assert len(slot_counts) == 2 and all(0 <= shard < 4 for shard, _ in slot_counts)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    docs = made_up.make_documents(spark, {})
    assert assign_shards(docs, ["doc_id"], n_shards=3).collect() == []
    for settings in ({}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(docs, ["doc_id"], **settings)
