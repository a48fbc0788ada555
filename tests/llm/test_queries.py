"""Test the corpus queries on the sample tables."""

import math
import re
import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from creditloom.llm import queries
from creditloom.session import run_concurrently
from tests.llm import brute_force
from tests.support import compute_pairwise_auc

EXPECTED_SCHEMAS = {
    queries.token_counts: "n_bytes bigint, n_pre_tokens bigint, n_tokens bigint",
    queries.benchmark_contamination: (
        "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.balanced_shards: (
        "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.top_inner_products: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.repeated_passages: (
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    queries.token_files: "start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.license_scan: (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    ),
    queries.packed_sequences: (
        "piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint"
    ),
    queries.near_duplicates: "n_shingles bigint, component_id bigint",
}


@pytest.fixture(scope="module")
def results(spark, larger_data_dir):
    """Map each query to its schema string and sorted result rows."""

    def run_query(query):
        df = query(spark.newSession(), larger_data_dir)
        return ", ".join(map(" ".join, df.dtypes)), sorted(df.collect())

    return dict(
        zip(
            EXPECTED_SCHEMAS,
            run_concurrently(spark, run_query, EXPECTED_SCHEMAS, threads=4),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def table(larger_data_dir):
    return lambda name: pd.read_parquet(f"{larger_data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(table):
    return table("documents").set_index("doc_id").text.sort_index().to_dict()


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_output_has_expected_schema_and_covers_all_documents(results, texts, query):
    schema, rows = results[query]
    assert EXPECTED_SCHEMAS[query] in schema
    if schema.startswith("doc_id bigint"):
        assert {row.doc_id for row in rows} == texts.keys()


def test_contamination_matches_brute_force(results, texts, table):
    def extract_ngrams(text):
        words = brute_force.alphanumeric_words(text)
        return [tuple(words[start : start + 10]) for start in range(len(words) - 9)]

    item_ngrams = {
        str(item.item_id): set(extract_ngrams(item.text))
        for item in table("benchmark").itertuples()
    }
    benchmark_ngrams = set().union(*item_ngrams.values())
    for row in results[queries.benchmark_contamination][1]:
        doc_ngrams = extract_ngrams(texts[row.doc_id])
        hit_positions = {
            start + i
            for start, ngram in enumerate(doc_ngrams)
            if ngram in benchmark_ngrams
            for i in range(10)
        }
        matched_ids = sorted(
            item_id
            for item_id in item_ngrams
            if hit_positions and not item_ngrams[item_id].isdisjoint(doc_ngrams)
        )
        digest = sha256(",".join(matched_ids).encode()).hexdigest()
        assert row[2:] == (
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        )


def test_shards_are_balanced_and_checksums_match(results, texts):
    rows = results[queries.balanced_shards][1]
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 24 and abs(
        shard_sizes - shard_sizes.mean()
    ).max() <= max(row.size for row in rows)


def test_top_inner_products_match_brute_force(results, table):
    vectors = {
        row.vec_id: [math.floor(64 * float(x)) for x in row.embedding]
        for row in table("embeddings").itertuples()
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    assert results[queries.top_inner_products][1] == brute_force.top_k_inner_products(
        vectors, query_vectors, 20
    )


def test_repeated_passages_match_brute_force(results, texts):
    expected = brute_force.remove_repeated_passages(texts, 50).values()
    assert [row[3:] for row in results[queries.repeated_passages][1]] == [
        (len(spans), sha256(retained_bytes).hexdigest())
        for spans, retained_bytes in expected
    ]


def test_token_files_and_packing_preserve_all_tokens(results, texts, ids_of):
    token_ids = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    n_tokens = 0
    for row in results[queries.token_files][1]:
        assert row[1:] == (
            n_tokens,
            len(token_ids[row.doc_id]),
            checksum(token_ids[row.doc_id]),
        )
        n_tokens += row.n_tokens
    pieces = results[queries.packed_sequences][1]
    for row in pieces:
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) <= math.ceil(n_tokens / 2048) + 2


def test_quality_accuracy_and_auc_on_held_out_labels(results, table):
    rows = results[queries.quality_scores][1]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    scores = pd.DataFrame([row.asDict() for row in rows if row.held_out]).merge(
        table("labels")
    )
    assert (scores.predicted == scores.quality).mean() >= 0.98
    assert compute_pairwise_auc(scores.quality, scores.score) >= 0.99


def test_base_license_phrase_counts_match_regex(results, texts):
    pattern = rb"(?<= )(?:cc by|general public license|all rights reserved)(?= )"
    for row in results[queries.license_scan][1]:
        words = brute_force.alphanumeric_words(texts[row.doc_id])
        assert row[1:3] == (
            len(words),
            len(re.findall(pattern, b" ".join([b"", *words, b""]))),
        )


def test_near_duplicates_match_brute_force(results, texts):
    shingles = brute_force.shingle_sets(texts, 4)
    component_ids = brute_force.components(
        texts, brute_force.find_jaccard_pairs(shingles, 0.85)
    )
    assert results[queries.near_duplicates][1] == [
        (n, len(shingles[n]), component_ids[n]) for n in texts
    ]
