"""Exact top-k inner product search over an M-tree with subtrees distributed across the cluster.

The root holds a bounded number of routing vectors and is sent to every task. Each vector is
assigned to the cell of its nearest routing vector. A cell that is too large for one task, such as
one with many duplicate vectors, is hash-partitioned into several subtrees. Subtree pages (see
``metric_tree``) are stored as the rows of a table.

A query first searches one subtree of its nearest cell. Its k-th score there is a lower bound: it
then searches only the cells whose bounding ball can reach that score, and drops results below it.
Queries are processed in blocks, so neither the queries nor the vectors have to fit on one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from creditloom.llm.corpus import ceil_div, deduplicate_by_id, materialize_step
from creditloom.llm.metric_tree import (
    NO_SCORE,
    Page,
    TopScores,
    build_pages,
    score_upper_bounds,
    pairwise_distances,
    search_pages,
    squared_norms,
)
from creditloom.operators.small import create_local_table
from creditloom.sources.storage import is_complete

_ROUTING_ROWS = 512
_ASSIGNMENTS_SCHEMA = (
    "id long, vector array<long>, cell long, distance double, square double"
)
_PAGES_SCHEMA = (
    "tree long, page long, is_leaf boolean, targets array<long>, vectors array<int>, "
    "radii array<double>, parent_distances array<double>, top_squares array<double>"
)
_RESULTS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int = 64) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantize_component)


@dataclass(frozen=True)
class VectorIndex:
    """Distributed M-tree index: stored subtree pages, plus root entries mapping cells to subtrees.

    Vectors are integer arrays, and shorter ones are treated as zero-padded. A row is excluded from
    both indexing and querying if its id, its vector or any component is null, or if its L2 norm is
    at least 2 ** 31, since scores could then overflow 64 bits. Rows are deduplicated by id, keeping
    the greatest vector.
    """

    pages: DataFrame
    cells: DataFrame
    routers: np.ndarray
    radii: np.ndarray
    top_squares: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "vector",
        tree_rows: int = 16_384,
        max_cells: int = 4_096,
    ) -> VectorIndex:
        """Build an index with up to roughly ``tree_rows`` vectors per subtree.

        At most ``max_cells`` routing vectors are sampled for the root. The sample affects only
        performance, not results.
        """
        valid_vectors = materialize_step(
            _select_valid_vectors(vectors, id_column, vector_column), "vectors"
        )
        n_rows, n_dims = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        sample = valid_vectors.orderBy(F.xxhash64("id")).limit(
            min(-(-n_rows // tree_rows), max_cells)
        )
        routers = _to_matrix(sample.toArrow()["vector"], n_dims or 1)
        assignments = materialize_step(
            valid_vectors.mapInArrow(
                partial(_assign_cells, routers), _ASSIGNMENTS_SCHEMA
            ),
            "cells",
        )

        cell_stats = assignments.groupBy("cell").agg(
            F.count("*"), F.max("distance"), F.max("square")
        )
        router_ids, cell_sizes, radii, max_sq_norms = map(
            np.asarray, cell_stats.toArrow().sort_by("cell").columns
        )
        n_trees = -(-cell_sizes // tree_rows)
        cell_rows = zip(
            router_ids,
            range(len(router_ids)),
            counts_to_offsets(n_trees)[:-1],
            n_trees,
            strict=True,
        )
        schema = "router long, cell long, first_tree long, n_trees long"
        cells = F.broadcast(create_local_table(vectors.sparkSession, cell_rows, schema))
        cell_vectors = assignments.withColumnRenamed("cell", "router").join(
            cells, "router"
        )
        tree_groups = cell_vectors.select(
            "id", "vector", _assign_tree().alias("tree")
        ).groupBy("tree")
        pages = materialize_step(
            tree_groups.applyInArrow(_build_page_table, _PAGES_SCHEMA), "pages"
        )
        return cls(
            pages, cells.drop("router"), routers[router_ids], radii, max_sq_norms
        )

    def save(self, path: str) -> None:
        """Write the pages, then the root. An unsaved index is lost when its Spark session ends."""
        self.pages.write.parquet(f"{path}/pages")
        n_cells, n_dims = self.routers.shape
        root_columns = {
            "cell": np.arange(n_cells),
            "router": pack_lists(self.routers.ravel(), n_dims * np.arange(n_cells + 1)),
            "radius": self.radii,
            "top_square": self.top_squares,
        }
        root = self.pages.sparkSession.createDataFrame(pa.table(root_columns)).join(
            self.cells, "cell"
        )
        root.write.parquet(f"{path}/root")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load a saved index. Only the root (at most ``max_cells`` entries) is read eagerly."""
        if not is_complete(spark, f"{path}/root"):
            raise FileNotFoundError(f"vector index not found at {path}")
        root = spark.read.parquet(f"{path}/root")
        root_table = root.toArrow().sort_by("cell")
        return cls(
            spark.read.schema(_PAGES_SCHEMA).parquet(f"{path}/pages"),
            F.broadcast(root.select("cell", "first_tree", "n_trees")),
            _to_matrix(root_table["router"], _max_dimension(root_table["router"])),
            root_table["radius"].to_numpy(),
            root_table["top_square"].to_numpy(),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "vector",
        skip_own_id: bool = True,
        block_rows: int = 1_024,
    ) -> DataFrame:
        """Return each query's top ``k`` inner products as query_id, 1-based rank, vec_id and score.

        Ties are broken by ascending vec_id. ``skip_own_id`` excludes the vector with the query's
        id. A query with fewer than ``k`` candidates returns them all, or no rows if it has none.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if not len(self.routers):
            return _select_top_k(
                create_local_table(queries.sparkSession, [], _RESULTS_SCHEMA), k
            )
        search_subtrees = partial(
            self._visit, k=k, skip_own_id=skip_own_id, block_rows=block_rows
        )
        valid_queries = _select_valid_vectors(queries, id_column, vector_column)
        assignments = valid_queries.mapInArrow(
            partial(_assign_cells, self.routers), _ASSIGNMENTS_SCHEMA
        ).join(self.cells, "cell")
        assigned_queries = materialize_step(
            assignments.select("id", "vector", _assign_tree().alias("home")), "queries"
        )
        initial_probes = assigned_queries.withColumns(
            {"tree": F.col("home"), "floor": F.lit(NO_SCORE)}
        )
        initial_results = materialize_step(search_subtrees(initial_probes), "nearby")

        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        lower_bounds = initial_results.groupBy(F.col("query_id").alias("id")).agg(
            kth_score
        )
        bounded_queries = assigned_queries.join(lower_bounds, "id", "left")
        bounded_queries = bounded_queries.withColumn(
            "floor", F.coalesce("floor", F.lit(NO_SCORE))
        )
        route_fn = partial(
            _find_candidate_cells, self.routers, self.radii, self.top_squares
        )
        routes = bounded_queries.mapInArrow(
            route_fn, f"{bounded_queries.schema.toDDL()}, reachable array<long>"
        )
        remaining_probes = (
            materialize_step(routes, "routes")
            .withColumn("cell", F.explode("reachable"))
            .join(self.cells, "cell")
            .withColumn(
                "tree",
                F.explode(F.expr("sequence(first_tree, first_tree + n_trees - 1)")),
            )
            .filter("tree != home")
        )
        return _select_top_k(
            initial_results.union(search_subtrees(remaining_probes)), k
        )

    def _visit(
        self, probes: DataFrame, k: int, skip_own_id: bool, block_rows: int
    ) -> DataFrame:
        """Search each subtree for the queries routed to it, replicating pages per query block."""
        block_counts = probes.groupBy("tree").agg(
            ceil_div(F.count("*"), block_rows).alias("n_blocks")
        )
        block_counts = materialize_step(block_counts, "crowds")
        query_blocks = probes.join(block_counts, "tree").select(
            "tree",
            F.pmod(F.hash("id"), "n_blocks").alias("block"),
            "id",
            "vector",
            "floor",
        )
        replicated_pages = self.pages.join(block_counts, "tree").withColumn(
            "block", F.explode(F.expr("sequence(0, n_blocks - 1)"))
        )
        cogrouped = replicated_pages.groupBy("tree", "block").cogroup(
            query_blocks.groupBy("tree", "block")
        )
        return cogrouped.applyInArrow(
            partial(_search_tree, k, skip_own_id), _RESULTS_SCHEMA
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicate_by_id(vectors.filter(sq_norm < 2.0**62), "id", "vector")


def _assign_tree() -> Column:
    return F.col("first_tree") + F.pmod(F.xxhash64("id"), "n_trees")


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _max_dimension(vectors: pa.ChunkedArray) -> int:
    return np.diff(unpack_lists(vectors)[1]).max(initial=1)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to ``n_dims`` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, offsets = unpack_lists(vectors)
    col_indices = concat_ranges(0, np.diff(offsets))
    matrix = np.zeros((len(vectors), n_dims))
    in_bounds = col_indices < n_dims
    matrix[offsets_to_row_indices(offsets)[in_bounds], col_indices[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def _iter_routing_distances(
    routers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield batch slices with their squared norms and distances to the root's routing vectors."""
    for batch in batches:
        for start in range(0, len(batch), _ROUTING_ROWS):
            rows = batch.slice(start, _ROUTING_ROWS)
            matrix = _to_matrix(rows["vector"], routers.shape[1])
            yield rows, squared_norms(matrix), pairwise_distances(matrix, routers)


def _assign_cells(
    routers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, sq_norms, distances in _iter_routing_distances(routers, batches):
        columns = [
            rows["id"],
            rows["vector"],
            distances.argmin(1),
            distances.min(1),
            sq_norms,
        ]
        yield pa.record_batch(columns, ["id", "vector", "cell", "distance", "square"])


def _find_candidate_cells(
    routers: np.ndarray,
    radii: np.ndarray,
    top_squares: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, sq_norms, distances in _iter_routing_distances(routers, batches):
        upper_bounds = score_upper_bounds(sq_norms, top_squares, distances - radii)
        is_candidate = upper_bounds >= rows["floor"].to_numpy()[:, None]
        cells = pack_lists(
            np.nonzero(is_candidate)[1].copy(),
            counts_to_offsets(is_candidate.sum(axis=1)),
        )
        yield rows.append_column("reachable", cells)


def _build_page_table(rows: pa.Table) -> pa.Table:
    pages = build_pages(
        rows["id"].to_numpy(),
        _to_matrix(rows["vector"], _max_dimension(rows["vector"])),
    )
    flat_pages = [
        page._replace(vectors=page.vectors.astype(np.int32).ravel()) for page in pages
    ]
    tree_id = rows["tree"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"tree": tree_id, "page": page_id, **page._asdict()}
            for page_id, page in enumerate(flat_pages)
        ]
    )


def _deserialize_pages(stored: pa.Table) -> list[Page]:
    stored = stored.sort_by("page")
    list_columns = (unpack_lists(stored[name]) for name in Page._fields[1:])
    columns = [np.split(values, offsets[1:-1]) for values, offsets in list_columns]
    return [
        page._replace(vectors=page.vectors.reshape(len(page.targets), -1).astype(float))
        for page in map(Page, stored["is_leaf"].to_pylist(), *columns)
    ]


def _search_tree(
    k: int, skip_own_id: bool, stored: pa.Table, visitors: pa.Table
) -> pa.Table:
    pages = _deserialize_pages(stored)
    query_ids = visitors["id"].to_numpy()
    top_k = TopScores(
        query_ids if skip_own_id else None, visitors["floor"].to_numpy(), k
    )
    if pages:
        search_pages(
            pages, _to_matrix(visitors["vector"], pages[0].vectors.shape[1]), top_k
        )
    rows, cols = np.nonzero(top_k.scores != NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": top_k.ids[rows, cols],
            "score": top_k.scores[rows, cols],
        }
    )
