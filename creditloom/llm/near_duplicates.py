"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Text is split into words on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle
size yields one shingle. A null or blank text has an empty shingle set and matches nothing. Rows
with a null id are dropped, and the rest are deduplicated by id. Shingles are compared as 64-bit
hashes. Documents with identical sets are joined once, represented by their smallest doc_id.

Two documents are a candidate pair when their prefixes (``shingle_prefixes``) meet the lower of
their two required shingle match counts, subject to the length and positional filters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.components import connected_components
from creditloom.llm.corpus import (
    ceil_div,
    deduplicate_by_id,
    materialize_step,
    prepare_texts,
    exclude_ids,
)
from creditloom.llm.shingle_prefixes import SimilarityConfig, profile_documents
from creditloom.operators.small import create_local_table
from creditloom.sources.scratch import store_result

# Joining up to this many pairs per posting is cheaper than another round of hub comparisons.
_CHEAP_PAIRS_PER_POSTING = 4
_MAX_BROADCAST_PAIRS = 1_000_000
_POSTING = ("doc_id", "size", "rest", "matches", "component")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (its group's smallest doc_id).

    Pairs already in the same connected component are skipped, so the cost of a large group of
    near duplicates is linear in its size rather than quadratic.
    """

    def build_groups() -> DataFrame:
        prefix_join = _PrefixJoin(
            prepare_texts(docs, id_column, text_column), similarity
        )
        components = prefix_join.components().toDF("representative", "component")
        classes = prefix_join.classes.join(components, "representative", "left")
        return prefix_join.profiles.join(classes, "set_key", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "representative", "doc_id").alias("component_id"),
        )

    return store_result(docs.sparkSession, "near-duplicates", build_groups)


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first DataFrame has first_id < second_id and their jaccard; the second maps each doc_id to
    its representative. The number of pairs can be quadratic in the size of a near-duplicate group.
    """
    prefix_join = _PrefixJoin(prepare_texts(docs, id_column, text_column), similarity)
    members = prefix_join.profiles.join(prefix_join.classes, "set_key", "left")
    representative = F.coalesce("representative", "doc_id").alias("representative")
    return prefix_join.links(), members.select("doc_id", representative)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    groups = near_duplicate_groups(docs, similarity, id_column, text_column)
    return exclude_ids(
        docs, groups.filter("doc_id != component_id").select("doc_id"), id_column
    )


class _PrefixJoin:
    """A prefix-filtered similarity self-join and its materialized intermediate tables."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig) -> None:
        self._ratio = similarity.ratio
        self._tile_rows = similarity.tile_rows
        self._unlinked = create_local_table(
            texts.sparkSession, [], "node long, component long"
        )
        self.profiles = materialize_step(
            profile_documents(texts, similarity), "profiles"
        )
        self._contenders = self.profiles.filter(F.size("prefix") > 0)
        classes = self._contenders.groupBy("set_key").agg(
            F.min("doc_id").alias("representative")
        )
        self.classes = materialize_step(classes, "classes")
        self._postings = self._useful_postings()

    def links(self) -> DataFrame:
        """Return all pairs of representatives that meet the similarity threshold."""
        postings = self._labelled(self._unlinked)
        return self._verified(
            self._all_candidates(postings, self._contested_lists(postings))
        )

    def components(self) -> DataFrame:
        """Compute the connected components of the similarity graph of representatives.

        As long as each round halves the remaining pairs, a document is only compared with a hub of
        its posting lists. The last round joins all postings that are still in different components.
        """
        components = self._unlinked
        prev_n_pairs = math.inf
        while True:
            postings = self._labelled(components)
            list_stats = self._contested_lists(postings)
            n_pairs, n_postings = list_stats.agg(
                F.sum("n_pairs"), F.sum("n_all")
            ).first()
            if not n_pairs:
                return components
            is_last = (
                n_pairs <= _CHEAP_PAIRS_PER_POSTING * n_postings
                or 2 * n_pairs > prev_n_pairs
            )
            find_candidates = self._all_candidates if is_last else self._hub_candidates
            edges = self._verified(find_candidates(postings, list_stats)).select(
                "first_id", "second_id"
            )
            components = connected_components(edges.union(components))
            prev_n_pairs = n_pairs
            if is_last:
                return components

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        return overlap.cast("long") * (numerator + denominator) >= size_sum * numerator

    def _useful_postings(self) -> DataFrame:
        """Build postings for the representatives' prefix shingles, pruning those that cannot match.

        ``rest`` counts a set's shingles from the current one onward. The smaller document of a pair
        must overlap on a larger fraction of its set, so only the start of its prefix is ``indexed``.
        """
        representatives = self.classes.select(F.col("representative").alias("doc_id"))
        entries = self._contenders.join(representatives, "doc_id", "left_semi").select(
            "*",
            F.posexplode(F.arrays_zip("prefix", "frequencies")).alias("place", "entry"),
        )
        size = F.col("size")
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        max_overlap = (
            ceil_div(size * numerator, denominator)
            + F.size("prefix")
            - F.col("place")
            - 1
        )
        postings = entries.select(
            F.col("entry.prefix").alias("shingle"),
            ceil_div(F.col("entry.frequencies"), self._tile_rows).alias("n_salts"),
            *("doc_id", "size", "matches"),
            (max_overlap - F.col("matches") + 1).alias("rest"),
            self._is_enough(max_overlap, 2 * size).alias("indexed"),
        )
        list_stats = postings.groupBy("shingle", "n_salts").agg(
            F.count("*").alias("n_all"),
            F.min(F.when(F.col("indexed"), size)).alias("least_size"),
        )
        list_stats = materialize_step(
            list_stats.filter("n_all > 1 AND least_size IS NOT NULL"), "least-sizes"
        )
        can_match = self._is_enough(
            F.expr("rest + matches - 1"), F.expr("size + least_size")
        )
        filtered_postings = self._with_lists(postings, list_stats).filter(can_match)
        return materialize_step(filtered_postings.select(*postings.columns), "postings")

    def _labelled(self, components: DataFrame) -> DataFrame:
        labelled = self._postings.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        return labelled.withColumn("component", F.coalesce("component", "doc_id"))

    def _contested_lists(self, postings: DataFrame) -> DataFrame:
        """Return the counts, largest (main) component and hub of each multi-component posting list.

        The hub is the document with the fewest rarer shingles, and so the most typical of its list.
        """
        hub_sort_key = F.struct(F.expr("size - rest").alias("place"), *_POSTING)
        component_stats = postings.groupBy("shingle", "n_salts", "component").agg(
            F.count("*").alias("n_all"),
            F.count_if("indexed").alias("n_indexed"),
            F.min(hub_sort_key).alias("hub"),
        )
        list_stats = component_stats.groupBy("shingle", "n_salts").agg(
            F.max(F.struct("n_all", "n_indexed", "component")).alias("main"),
            F.sum("n_all").alias("n_all"),
            F.sum("n_indexed").alias("n_indexed"),
            F.min("hub").alias("hub"),
        )
        n_pairs = F.expr(
            "double(n_indexed - main.n_indexed) * n_all"
            " + double(main.n_indexed) * (n_all - main.n_all)"
        )
        return materialize_step(
            list_stats.withColumn("n_pairs", n_pairs).filter("n_pairs > 0"), "lists"
        )

    @staticmethod
    def _with_lists(postings: DataFrame, list_stats: DataFrame) -> DataFrame:
        """Join each posting to its list's statistics, salting long lists to avoid skew."""
        salted = postings.withColumn("salt", F.pmod(F.xxhash64("doc_id"), "n_salts"))
        replicated = list_stats.withColumn(
            "salt", F.explode(F.expr("sequence(0, n_salts - 1)"))
        )
        return salted.join(replicated.drop("n_salts"), ["shingle", "salt"])

    def _can_match(self) -> Column:
        """Build the component, length and positional filters for a shingle's postings ``a`` and ``b``."""
        positional_bound = F.expr(
            "least(a.rest, b.rest) + least(a.matches, b.matches) - 1"
        )
        max_overlap = F.least(positional_bound, "a.size", "b.size")
        components_differ = F.col("a.component") != F.col("b.component")
        return components_differ & self._is_enough(
            max_overlap, F.expr("a.size + b.size")
        )

    @staticmethod
    def _matched_often_enough(pairs: DataFrame) -> DataFrame:
        min_matches = F.least("a.matches", "b.matches").alias("demanded")
        ids = (F.col("a.doc_id").alias("a_id"), F.col("b.doc_id").alias("b_id"))
        return pairs.groupBy(*ids, min_matches).count().filter("count >= demanded")

    def _hub_candidates(self, postings: DataFrame, list_stats: DataFrame) -> DataFrame:
        """Pair each document with the hub that shares the most prefix shingles with it."""
        joined = self._with_lists(postings, list_stats)
        pairs = joined.select(F.struct(*_POSTING).alias("a"), F.col("hub").alias("b"))
        candidates = self._matched_often_enough(pairs.filter(self._can_match()))
        best_hub_id = F.max(F.struct("count", "b_id"))["b_id"]
        return candidates.groupBy("a_id").agg(best_hub_id.alias("b_id"))

    def _all_candidates(self, postings: DataFrame, list_stats: DataFrame) -> DataFrame:
        """Return all candidate pairs whose documents are in different components.

        Indexed postings in a list's main component are joined only to other components; the other
        indexed postings are joined to the whole list. Both sides of each join are split into tiles.
        """
        joined = self._with_lists(postings, list_stats)
        in_main = F.col("component") == F.col("main.component")
        n_indexed = F.expr("if(of_main, main.n_indexed, n_indexed - main.n_indexed)")
        n_probing = F.expr("if(of_main, n_all - main.n_all, n_all)")
        n_tiles = {
            "a": ceil_div(n_probing, self._tile_rows),
            "b": ceil_div(n_indexed, self._tile_rows),
        }

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.filter(n_indexed > 0).select(
                *("shingle", "of_main"),
                F.pmod(F.hash("doc_id"), n_tiles[side]).alias(f"{side}_tile"),
                F.explode(F.sequence(F.lit(0), n_tiles[other_side] - 1)).alias(
                    f"{other_side}_tile"
                ),
                F.struct(*_POSTING).alias(side),
            )

        probes_main = F.explode(
            F.when(in_main, F.lit([False])).otherwise(F.lit([False, True]))
        )
        probe_side = assign_tiles(joined.withColumn("of_main", probes_main), "a", "b")
        index_side = assign_tiles(
            joined.filter("indexed").withColumn("of_main", in_main), "b", "a"
        )
        b_is_smaller = F.expr(
            "b.size < a.size OR b.size = a.size AND b.doc_id < a.doc_id"
        )
        pairs = probe_side.join(index_side, ["shingle", "of_main", "a_tile", "b_tile"])
        return self._matched_often_enough(
            pairs.filter(b_is_smaller & self._can_match())
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Filter candidates by exact Jaccard similarity. If few, only their sets are shuffled."""
        pairs = materialize_step(candidates.select("a_id", "b_id"), "candidates")
        shingle_sets = self._contenders.select("doc_id", "size", "shared")
        a_sets, b_sets = (
            shingle_sets.toDF(f"{x}_id", f"{x}_size", f"{x}_shared") for x in "ab"
        )
        if pairs.count() <= _MAX_BROADCAST_PAIRS:
            b_sets = b_sets.join(F.broadcast(pairs.select("b_id")), "b_id", "left_semi")
            pairs = F.broadcast(pairs)
        candidates = pairs.join(a_sets, "a_id").join(b_sets, "b_id")
        overlap = F.size(F.array_intersect("a_shared", "b_shared"))
        size_sum = F.expr("a_size + b_size")
        return candidates.filter(self._is_enough(overlap, size_sum)).select(
            F.least("a_id", "b_id").alias("first_id"),
            F.greatest("a_id", "b_id").alias("second_id"),
            (overlap / (size_sum - overlap)).alias("jaccard"),
        )
