"""End-to-end tests for the CLI commands, using synthetic texts and vectors."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom import commands
from creditloom.llm.cli import main
from creditloom.llm.queries import PIECE_VOCABULARY
from creditloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm import made_up

CLEAN, SPAM = range(30), range(30, 40)
NEAR_COPY, LEAKING = 40, 41


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    texts = {n: made_up.generate_text(rng, 150) for n in (*CLEAN, LEAKING)}
    texts |= {n: "$$$ ".join(made_up.words(rng, 40)) for n in SPAM}
    return texts | {NEAR_COPY: texts[0] + "indeed"}


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return write_parquet


@pytest.fixture
def docs(stored, texts):
    return stored("documents", doc_id=list(texts), text=list(texts.values()))


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a command, assert that it succeeds, and return its output directory."""
    monkeypatch.setattr(commands, "build_session", lambda: spark)

    def run_command(name, *paths, options=""):
        assert (
            main([name, *map(str, paths), str(tmp_path / name), *options.split()]) == 0
        )
        return tmp_path / name

    return run_command


def read_sorted_rows(path, *columns):
    return sorted(
        zip(*pq.read_table(path).select(columns).to_pydict().values(), strict=True)
    )


def test_filter_commands_can_be_chained(run, stored, docs, texts):
    labels = stored(
        "labels", doc_id=[*CLEAN, *SPAM], good=[1] * len(CLEAN) + [0] * len(SPAM)
    )
    benchmark = stored("benchmark", item_id=["q1"], text=[texts[LEAKING][:200]])
    model = run("train-quality", docs, labels, options="--label-column good")
    filtered = run("filter-quality", docs, model)
    deduplicated = run("drop-near-duplicates", filtered, options="--threshold 0.9")
    decontaminated = run("decontaminate", deduplicated, benchmark)
    assert read_sorted_rows(decontaminated, "doc_id", "text") == [
        (n, texts[n]) for n in CLEAN
    ]


def test_existing_output_is_not_overwritten(run, docs, texts):
    output_dir = run("strip-passages", docs)
    assert main(["scan-licenses", str(docs), str(output_dir)]) == 1
    assert dict(read_sorted_rows(output_dir, "doc_id", "text")) == texts | {
        NEAR_COPY: "indeed"
    }


def test_reports_and_shards_include_all_documents(run, docs, texts):
    counts = run("count-tokens", docs, resolve_tokenizer_path(PIECE_VOCABULARY))
    shards = run("shard", docs, options="--target-bytes 30000 --dimensions doc_id")
    for output in (counts, run("scan-licenses", docs), shards):
        assert read_sorted_rows(output, "doc_id") == [(n,) for n in sorted(texts)]
    assert set(read_sorted_rows(shards, "shard")) == {(0,), (1,)}


def test_pack_and_export_preserve_all_tokens(run, docs, texts, tokenizer_path, ids_of):
    expected = sorted(token for text in texts.values() for token in ids_of(text))
    packed = run("pack", docs, tokenizer_path, options="--capacity 512")
    sequences = [
        np.frombuffer(ids, "<u4") for (ids,) in read_sorted_rows(packed, "ids")
    ]
    assert (
        max(map(len, sequences)) == 512
        and sorted(np.concatenate(sequences)) == expected
    )
    manifest = run("export-tokens", docs, tokenizer_path) / "manifest"
    assert sum(n for (n,) in read_sorted_rows(manifest, "n_tokens")) == len(expected)


def test_saved_index_returns_top_k_for_new_queries(run, stored):
    vectors, queries = np.split(
        np.random.default_rng(0).integers(-9, 9, (303, 6)), [300]
    )
    vectors_path = stored("vectors", vec_id=range(300), embedding=list(vectors / 64))
    queries_path = stored("queries", vec_id=range(3), embedding=list(queries / 64))
    output_dir = run(
        "search-vectors",
        queries_path,
        run("index-vectors", vectors_path),
        options="-k 4",
    )
    expected = np.argsort(-queries @ vectors.T, kind="stable")[:, :4]
    assert [
        row[2] for row in read_sorted_rows(output_dir, "query_id", "rank", "vec_id")
    ] == list(expected.ravel())
