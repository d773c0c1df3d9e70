"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated to one *representative*, regardless of their number.
2. The representatives' band hashes are shuffled without the text. Documents that share a *bucket* are candidates, and
   a candidate's *leader* is the document with the lowest id in any of its shared buckets.
3. Candidates with the same leader are partitioned into *blocks* of bounded size. Two blocks that share a bucket form
   a *tile*, which receives the relevant members' texts. This spreads a skewed bucket over many tasks, shuffles a text
   once per tile instead of once per band or pair, and assigns each pair to exactly one tile.
4. Each tile verifies its candidate pairs on their full n-gram sets. Candidate pairs are never materialized as rows.

If a leader has many candidates, they are first compared with it. Those that are similar enough form its *core*, whose
members need no pairwise comparison, so a huge group of near-duplicates takes linear work. No group is truncated.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.batches import map_texts
from logmill.llm.minhash import Banding
from logmill.llm.tiles import (
    PAIRS_SCHEMA,
    SKETCH_SCHEMA,
    SUMMARY_SCHEMA,
    as_pairs,
    jaccard_similarities,
    sketch,
    summarize,
    verified_links,
)
from logmill.operators.components import connected_components
from logmill.operators.joins import lookup_join
from logmill.storage.scratch import materialize

# Target number of documents per block. A document with more than _GRAMS_PER_DOCUMENT n-grams counts as several.
BLOCK_DOCUMENTS = 768
_GRAMS_PER_DOCUMENT = 768


class JaccardJoin:
    """Links documents whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Bands and rows are chosen so that a pair exactly at the threshold is found with probability ``recall``. Recall
    rises with similarity, and identical sets are always found. Every link is verified, so there are no false
    positives. Texts are tokenized by :mod:`logmill.llm.words`, and ids are integers. The constructor eagerly
    sketches the corpus and finds the candidates.

    A text with fewer than ``n`` words matches only texts with the same words. A text with no words matches only its
    exact duplicates, with null treated as empty. Rows with a null id are skipped. Rows that share an id are one
    document; if their texts differ, the one with the lowest hash is used. Other columns are ignored, and empty
    input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        n: int = 5,
        threshold: float = 0.8,
        recall: float = 0.9999,
        max_hashes: int = 128,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_documents: int = BLOCK_DOCUMENTS,
    ):
        self.banding = Banding.for_recall(threshold, recall, max_hashes)
        self._docs = docs
        self._n = n
        self._threshold = threshold
        self._block_documents = block_documents
        text = F.col(text_column).cast("string").alias("text")
        self._identity = F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(
            text
        ).alias("version")

        texts = docs.select(*self._identity, text).dropna(subset="doc_id")
        sketches = map_texts(
            F.col("text"), partial(sketch, n=n, banding=self.banding), SKETCH_SCHEMA
        )
        sketched = texts.withColumn("sketch", sketches).select(
            "doc_id", "version", "sketch.*"
        )
        self._members = materialize(_min_row_per_key(sketched, "doc_id", "rows"))
        self._sets = materialize(
            _min_row_per_key(self._members.drop("rows"), "fingerprint", "copies")
        )
        candidates = materialize(
            self._sets.drop("fingerprint").join(
                _find_candidate_pairs(self._sets), "doc_id"
            )
        )
        with_texts = candidates.join(
            texts.withColumnRenamed("version", "found"), "doc_id"
        ).filter("found = version")
        self._candidates = materialize(
            with_texts.drop("found", "version"), replacing=candidates
        )

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` and ``n_links``, its link count including exact duplicates.

        A class is a connected component of the link graph, identified by its lowest document id.
        """
        # Jaccard distance is a metric, so all documents within half the threshold distance of a leader are linked.
        links, cores = self._summary(core_similarity=(1 + self._threshold) / 2)
        core_sizes = cores.groupBy("leader").agg(F.sum("copies").alias("total"))
        core_link_counts = lookup_join(cores, core_sizes, ["leader"]).selectExpr(
            "doc_id", "total - copies"
        )
        link_counts = (
            links.select("doc_id", "links")
            .union(core_link_counts)
            .groupBy("doc_id")
            .agg(F.sum("links").alias("links"))
        )
        representatives = self._sets.join(link_counts, "doc_id", "left").join(
            _find_components(links, cores), "doc_id", "left"
        )
        class_lookup = representatives.select(
            "fingerprint",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        return lookup_join(self._members, class_lookup, ["fingerprint"]).select(
            "doc_id", "class_id", "n_links"
        )

    def pairs(self) -> DataFrame:
        """Return one row per linked pair of representatives: ``doc_id``, the higher ``other_id``, and ``jaccard``."""
        return self._verify(
            self._candidates.select("doc_id").limit(0), as_pairs, PAIRS_SCHEMA
        )

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with its ``representative``, the lowest document id with the same n-gram set."""
        representatives = self._sets.select(
            "fingerprint", F.col("doc_id").alias("representative")
        )
        return lookup_join(self._members, representatives, ["fingerprint"]).select(
            "doc_id", "representative"
        )

    def one_of_each_class(self) -> DataFrame:
        """Deduplicate the input, keeping one row with all its columns for the lowest document id in each class."""
        # Link counts are not needed here, so core members only have to be linked to their leader.
        duplicates = _find_components(*self._summary(core_similarity=self._threshold))
        retained_ids = materialize(
            self._sets.select("doc_id").join(duplicates, "doc_id", "left_anti")
        )
        retained_docs = self._docs.select(
            *self._identity, F.struct("*").alias("row")
        ).join(retained_ids, "doc_id", "left_semi")
        row_number = F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY version)")
        return (
            retained_docs.withColumn("place", row_number)
            .filter("place = 1")
            .select("row.*")
        )

    def _summary(self, core_similarity: float) -> tuple[DataFrame, DataFrame]:
        """Return the link summary, excluding links within a core, and the core members."""
        cores = self._cores(core_similarity)
        return materialize(self._verify(cores, summarize, SUMMARY_SCHEMA)), cores

    def _cores(self, min_similarity: float) -> DataFrame:
        """Return ``doc_id``, ``leader`` and ``copies`` of candidates with at least ``min_similarity`` to their leader.

        Only leaders whose candidates span more than one block are considered.
        """
        n = self._n
        members = self._candidates.select("doc_id", "leader", "copies", "size", "text")

        @F.arrow_udf("double")
        def similarity(texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
            return jaccard_similarities(texts, leader_texts, n)

        large_groups = (
            members.groupBy(F.col("leader").alias("doc_id"))
            .agg(self._blocks_needed())
            .filter("blocks > 1")
        )
        leaders = members.join(materialize(large_groups), "doc_id", "left_semi")
        leaders = materialize(
            leaders.selectExpr(
                "doc_id AS leader", "size AS its_size", "text AS its_text"
            ).distinct()
        )
        size_ratio = F.least("size", "its_size") / F.greatest("size", "its_size")
        leader_pairs = lookup_join(members, leaders, ["leader"]).filter(
            size_ratio >= min_similarity
        )
        scored = leader_pairs.select(
            "doc_id",
            "leader",
            "copies",
            similarity("text", "its_text").alias("similarity"),
        )
        return materialize(scored.distinct()).filter(
            F.col("similarity") >= min_similarity
        )

    def _verify(
        self, cores: DataFrame, format_links: Callable, schema: str
    ) -> DataFrame:
        """Repartition the candidates by tile and apply ``format_links`` to the verified links."""
        find_links = partial(verified_links, n=self._n, threshold=self._threshold)
        low = F.least("block", "other").alias("low")
        high = F.greatest("block", "other").alias("high")
        routed = self._candidates.join(self._routes(cores), "doc_id")
        tiles = routed.select(
            low, high, "block", "doc_id", "copies", "buckets", "text"
        ).repartition("low", "high")
        sorted_tiles = tiles.sortWithinPartitions("low", "high", "doc_id")
        return sorted_tiles.mapInArrow(
            lambda batches: map(format_links, find_links(batches)), schema
        )

    def _routes(self, cores: DataFrame) -> DataFrame:
        """Return each candidate's ``block`` with every ``other`` block to compare it against, possibly its own.

        A candidate is compared with each group (``party``) it shares a bucket with: a whole core or one non-core block.
        """
        members = self._candidates.select("doc_id", "leader", "size", "shared")
        members = members.join(
            cores.select("doc_id", F.lit(True).alias("in_core")), "doc_id", "left"
        ).fillna(False)
        group_keys = ["leader", "in_core"]
        salt = F.pmod(F.xxhash64("doc_id"), "blocks")

        def if_in_core(core_value: Column, non_core_value: Column) -> Column:
            return (
                F.when(F.col("in_core"), core_value)
                .otherwise(non_core_value)
                .cast("long")
            )

        group_id = F.xxhash64("leader", if_in_core(F.lit(-1), salt))
        assignments = lookup_join(
            members, members.groupBy(*group_keys).agg(self._blocks_needed()), group_keys
        ).select(
            "doc_id",
            "in_core",
            group_id.alias("party"),
            if_in_core(F.col("blocks"), F.lit(1)).alias("parts"),
            F.xxhash64(group_id, if_in_core(salt, F.lit(0))).alias("block"),
            "shared",
        )
        assignments = materialize(assignments).withColumn("bucket", F.explode("shared"))
        bucket_groups = assignments.selectExpr(
            "bucket", "party AS met", "parts"
        ).distinct()
        comparisons = lookup_join(
            assignments.drop("parts"), bucket_groups, ["bucket"]
        ).filter("NOT in_core OR met != party")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        target_blocks = (
            comparisons.select("doc_id", "block", "met", "parts")
            .distinct()
            .withColumn("part", all_salts)
        )
        return target_blocks.select(
            "doc_id", "block", F.xxhash64("met", "part").alias("other")
        )

    def _blocks_needed(self) -> Column:
        load = F.sum(F.greatest("size", F.lit(_GRAMS_PER_DOCUMENT)))
        return F.ceil(load / (_GRAMS_PER_DOCUMENT * self._block_documents)).alias(
            "blocks"
        )


def _min_row_per_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
    """Return the minimum row per key, ordered by the other columns, with the key's row count in ``count_column``."""
    min_row = F.min(F.struct(*(name for name in df.columns if name != key)))
    return (
        df.groupBy(key)
        .agg(min_row.alias("least"), F.count("*").alias(count_column))
        .select(key, "least.*", count_column)
    )


def _find_candidate_pairs(representatives: DataFrame) -> DataFrame:
    """Return each candidate with its ``leader`` and its ``shared`` buckets (at most one per band)."""
    doc_buckets = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = lookup_join(
        doc_buckets, bucket_stats.filter("members > 1").drop("members"), ["bucket"]
    )
    return shared_buckets.groupBy("doc_id").agg(
        F.min("leader").alias("leader"), F.collect_list("bucket").alias("shared")
    )


def _find_components(links: DataFrame, cores: DataFrame) -> DataFrame:
    """Map each representative to its ``component``, the lowest id in its class, omitting that document itself."""
    edges = links.select("doc_id", "other").union(cores.select("doc_id", "leader"))
    return connected_components(edges).toDF("doc_id", "component")
