"""Command-line interface for running corpus jobs from a shell or ``spark-submit``."""

from __future__ import annotations

from collections.abc import Sequence

from creditloom.commands import Commands
from creditloom.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, preview its result and return the exit code."""
    commands = Commands("creditloom.llm", __doc__)
    add_command = commands.add

    add_command("count-tokens", jobs.run_token_counts, "input_path", "vocabulary_path")
    add_command("scan-licenses", jobs.run_license_scan, "input_path")

    train = add_command(
        "train-quality", jobs.run_quality_training, "input_path", "labels_path"
    )
    train.add_argument("--label-column")
    train.add_argument(
        "--max-rows", type=int, help="the most labelled documents to learn from"
    )
    filter_quality = add_command(
        "filter-quality", jobs.run_quality_filter, "input_path", "model_path"
    )
    filter_quality.add_argument("--accepted-score", type=float)

    dedup = add_command(
        "drop-near-duplicates", jobs.run_near_duplicate_filter, "input_path"
    )
    dedup.add_argument("--shingle-words", type=int)
    dedup.add_argument(
        "--threshold", type=float, help="the least Jaccard similarity of a link"
    )
    strip = add_command("strip-passages", jobs.run_passage_filter, "input_path")
    strip.add_argument(
        "--window", type=int, help="the least length of a passage in bytes"
    )
    decontaminate = add_command(
        "decontaminate", jobs.run_decontamination, "input_path", "benchmark_path"
    )
    decontaminate.add_argument("--window-words", type=int)
    decontaminate.add_argument(
        "--containment", type=float, help="the share of a window that must occur"
    )

    shard = add_command("shard", jobs.run_sharding, "input_path")
    shard.add_argument(
        "--dimensions", nargs="+", required=True, help="the columns to cut along"
    )
    shard.add_argument("--target-bytes", type=int)
    pack = add_command("pack", jobs.run_packing, "input_path", "tokenizer_path")
    pack.add_argument("--capacity", type=int, help="the tokens of a sequence")
    export = add_command(
        "export-tokens", jobs.run_token_export, "input_path", "tokenizer_path"
    )
    for subparser in (pack, export):
        subparser.add_argument(
            "--end-id", type=int, help="the id that follows every document"
        )

    index = add_command("index-vectors", jobs.run_vector_indexing, "input_path")
    search = add_command(
        "search-vectors", jobs.run_vector_search, "queries_path", "index_path"
    )
    search.add_argument("-k", type=int)
    search.add_argument(
        "--skip-own-id", action="store_true", help="if the queries are indexed too"
    )
    for subparser in (index, search):
        subparser.add_argument("--scale", type=int)
    return commands.run(argv)
