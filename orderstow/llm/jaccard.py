"""Jaccard similarity self-join on word shingle sets, using prefix filtering under multiple global orderings.

Under any global ordering of shingles, two sets with similarity of at least t share a shingle within their first
``size - ceil(t * size) + 1`` elements. Candidate pairs are generated from the first ordering's prefixes and pruned by
positional and signature filters. Their prefixes must also overlap under every other ordering before the full sets are
intersected. None of the filters produce false negatives. Shingles are compared as 64-bit hashes.

Identical sets are deduplicated to one representative before the join. Clustering avoids enumerating all pairs in a
large group of near-duplicates: each member is first compared with a pivot, and after that only pairs that are still in
different connected components are considered.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderstow.llm.components import connected_components
from orderstow.llm.corpus_counts import with_corpus_counts
from orderstow.llm.documents import prepare_documents
from orderstow.llm.shingles import (
    SET_SCHEMA,
    SIGNATURE_WORDS,
    described_sets,
    shingle_sets,
)
from orderstow.llm.shuffles import prevent_broadcast, salted_join, materialize
from orderstow.sources.files import scratch_folder, new_work_dir

# Posting lists are split into tiles of about this size, so separate tasks can compare them with the list's probes.
_POSTINGS_PER_TILE = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle_words >= 1 and self.orders >= 1
        ):
            raise ValueError(
                f"{self} needs a threshold above 0 and up to 1, one word and one order at least"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.ratio.as_integer_ratio()
        return (numerator + denominator) * overlap.cast("bigint") >= numerator * (
            size + other_size
        )


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, n_shingles, component_id)`` for each document.

    ``n_shingles`` is the size of the shingle set, and ``component_id`` is the smallest id in the connected component.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Text shorter than a shingle forms a single
    shingle. Text that is null or contains no words has no shingles and never matches. Null and duplicate ids are
    handled by ``documents.prepare_documents``. Other columns are ignored, and empty input produces empty output.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        join = _PrefixJoin(docs, similarity, scratch_dir)
        components = connected_components(
            join.verified(join.pivot_pairs()), scratch_dir
        )
        cross_edges = join.verified(join.pairs_across(components))
        components = connected_components(
            components.union(cross_edges), scratch_dir
        ).toDF("class_id", "component_id")
        members = salted_join(
            materialize(join.members(), scratch_dir),
            components,
            ["class_id"],
            "doc_id",
            "left",
        )
        result = members.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "class_id").alias("component_id"),
        )
        return materialize(
            result, new_work_dir(docs.sparkSession, "similar-components")
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return class memberships ``(doc_id, n_shingles, class_id)`` and all matching class pairs ``(low_id, high_id)``.

    A class groups documents with identical shingle sets and is identified by its smallest id. Edge cases are handled
    as in ``cluster_similar_documents``. Prefer that function when clusters are large, since n near-duplicates produce
    up to n * (n - 1) / 2 pairs.
    """
    output_dir = new_work_dir(docs.sparkSession, "similar-pairs")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        join = _PrefixJoin(docs, similarity, scratch_dir)
        return materialize(join.members(), output_dir), materialize(
            join.verified(join.all_pairs()).toDF("low_id", "high_id"), output_dir
        )


class _PrefixJoin:
    """Generates and verifies candidate pairs ``(probe_id, doc_id)`` over the distinct shingle sets of a corpus."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, scratch_dir: str):
        self._similarity = similarity
        self._scratch = scratch_dir
        sets = with_corpus_counts(
            prepare_documents(docs),
            partial(shingle_sets, similarity.shingle_words),
            partial(described_sets, similarity.ratio, similarity.orders),
            from_arrow_schema(SET_SCHEMA),
            scratch_dir,
        )
        self._sets = materialize(sets, scratch_dir)
        class_aggs = (
            F.first(name).alias(name)
            for name in sets.columns
            if name not in ("doc_id", "set_digest")
        )
        classes = self._sets.where(F.col("set_digest").isNotNull()).groupBy(
            "set_digest"
        )
        self._classes = materialize(
            classes.agg(F.min("doc_id").alias("doc_id"), *class_aggs), scratch_dir
        )

    def members(self) -> DataFrame:
        sizes = self._sets.select("doc_id", "n_shingles", "set_digest")
        class_ids = self._classes.select(
            "set_digest", F.col("doc_id").alias("class_id")
        )
        joined = salted_join(sizes, class_ids, ["set_digest"], "doc_id", "left")
        return joined.select(
            "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
        )

    def all_pairs(self) -> DataFrame:
        postings = self._postings(self._classes)
        enriched = self._with_list_figures(
            postings, postings.groupBy("shingle").agg(F.count("*").alias("list_length"))
        )
        return self._candidates(
            _tiled_join(enriched, enriched).where("probe.doc_id < doc_id")
        )

    def pivot_pairs(self) -> DataFrame:
        """Pair the documents in each posting list with the list's pivot.

        The pivot is the document with the most frequent shingles, which is likely to be the original.
        """
        postings = self._postings(self._classes, "commonness")
        pivot = F.max_by(F.struct(*postings.columns), F.struct("commonness", "doc_id"))
        pivots = postings.where("is_early").groupBy("shingle").agg(pivot.alias("probe"))
        return self._candidates(
            salted_join(postings, pivots, ["shingle"], "doc_id").where(
                "probe.doc_id <> doc_id"
            )
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs. Members of a posting list's largest component never probe it."""
        labeled = self._classes.drop("shared").join(
            prevent_broadcast(components), "doc_id", "left"
        )
        labeled = materialize(
            labeled.withColumn("component_id", F.coalesce("component_id", "doc_id")),
            self._scratch,
        )
        postings = self._postings(labeled, "component_id")
        multi_component_lists = (
            postings.groupBy("shingle", "component_id")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(F.struct("count", "component_id")).alias("largest"),
                F.sum("count").alias("list_length"),
            )
            .where("largest.count < list_length")
        )
        enriched = self._with_list_figures(postings, multi_component_lists)
        pairs = _tiled_join(
            enriched, enriched.where("component_id <> largest.component_id")
        )
        return self._candidates(
            pairs.where(
                "component_id = largest.component_id OR component_id > probe.component_id"
            )
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Keep candidates whose prefixes overlap under all other orderings and whose similarity meets the threshold."""
        other_prefixes = F.slice("prefixes", 2, self._similarity.orders - 1).alias(
            "prefixes"
        )
        sets = self._classes.select(
            "doc_id", F.struct("n_shingles", "shared", other_prefixes)
        )
        pairs = salted_join(
            materialize(pairs, self._scratch),
            sets.toDF("probe_id", "probe"),
            ["probe_id"],
            "doc_id",
        )
        pairs = pairs.join(prevent_broadcast(sets.toDF("doc_id", "own")), "doc_id")
        prefixes_overlap = F.forall(
            F.zip_with("own.prefixes", "probe.prefixes", F.arrays_overlap), lambda x: x
        )
        overlap = F.size(F.array_intersect("own.shared", "probe.shared"))
        is_match = self._similarity.is_enough(
            overlap, F.col("own.n_shingles"), F.col("probe.n_shingles")
        )
        return pairs.where(F.when(prefixes_overlap, is_match)).select(
            "probe_id", "doc_id"
        )

    def _postings(self, classes: DataFrame, *extra_cols: str) -> DataFrame:
        """Build an inverted index with one row per shingle in each set's first prefix.

        ``remaining`` counts the set's shingles from that position onward. ``is_early`` marks positions early enough
        to allow a match with a set of the same size. The first shingle shared by a matching pair always satisfies
        ``is_early`` in the smaller set.
        """
        exploded_prefix = F.posexplode(F.col("prefixes")[0]).alias(
            "position", "shingle"
        )
        size = F.col("n_shingles")
        remaining = F.expr("n_shared - position").alias("remaining")
        is_early = self._similarity.is_enough(remaining, size, size).alias("is_early")
        set_cols = ("doc_id", "n_shingles", "n_shared", "signature", *extra_cols)
        return classes.select(*set_cols, exploded_prefix).select(
            "shingle", remaining, is_early, *set_cols
        )

    def _with_list_figures(
        self, postings: DataFrame, list_stats: DataFrame
    ) -> DataFrame:
        return materialize(
            salted_join(postings, list_stats, ["shingle"], "doc_id"), self._scratch
        )

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Apply the positional and signature filters to postings joined to a ``probe``, returning distinct pairs.

        Spark pushes the predicate into the join condition, so rejected pairs are never materialized.
        """
        bit_diffs = (
            F.expr(f"bit_count(signature[{i}] ^ probe.signature[{i}])")
            for i in range(SIGNATURE_WORDS)
        )
        signature_bound = (
            F.col("n_shared") + F.col("probe.n_shared") - sum(bit_diffs)
        ) / 2
        max_overlap = F.least("remaining", "probe.remaining", signature_bound)
        is_candidate = self._similarity.is_enough(
            max_overlap, F.col("n_shingles"), F.col("probe.n_shingles")
        )
        return (
            pairs.where(is_candidate)
            .select(F.col("probe.doc_id").alias("probe_id"), "doc_id")
            .distinct()
        )


def _tiled_join(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Join each posting to every ``probe`` with the same shingle, requiring ``is_early`` on at least one side."""
    n_tiles = F.ceil(F.col("list_length") / _POSTINGS_PER_TILE)
    join_flags = F.when(F.col("probe.is_early"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile")
    probes = probes.select("shingle", F.struct("*").alias("probe"), tiles).withColumn(
        "is_early", F.explode(join_flags)
    )
    tiled = postings.withColumn("tile", F.pmod(F.xxhash64("doc_id"), n_tiles))
    return tiled.join(prevent_broadcast(probes), ["shingle", "tile", "is_early"])
