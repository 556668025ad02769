"""Exact n-gram Jaccard self-join of documents, implemented as a metric-space similarity join.

Unrelated documents are all at distance 1 from each other, so randomly sampled pivots would put
every document in every boundary window. The initial pivots are therefore derived from the
shingles, in three steps that preserve every matching pair:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune sets that have too many unique shingles to match any other set.
3. Assign each remaining set to the regions of the pivots that contain its rarest shingles.

``jaccard_regions`` then joins the regions recursively using Voronoi partitions and windows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    log2,
    xxhash64,
    zeroifnull,
)

from growthlens.llm.jaccard_regions import RegionJoin
from growthlens.llm.shingles import shingle_set
from growthlens.operators.components import connected_components
from growthlens.plans.broadcast import broadcast_if_small
from growthlens.plans.lineage import Scratch, materialize

# Fraction of the hash range sampled for unique shingles, as a multiple of (1 - threshold).
_UNIQUE_SHINGLE_MARGIN = 1.5


@dataclass(frozen=True)
class JaccardJoin:
    """Links between similar distinct shingle sets, and the mapping from documents to sets.

    ``members`` has doc_id, n_shingles and ``set_id``, the lowest doc_id with the same set.
    ``links`` has the set ids left_id and right_id (left_id < right_id) and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame

    def classes(self) -> DataFrame:
        """Return each document's n_shingles and ``component_id``, the lowest connected doc_id."""
        components = connected_components(self.links, "left_id", "right_id")
        components = broadcast_if_small(components).withColumnRenamed("node", "set_id")
        return self.members.join(components, "set_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component", "set_id").alias("component_id"),
        )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, sample_fraction: float = 1
) -> DataFrame:
    sets = docs.select(
        "doc_id", shingle_set(col("text"), shingle_words, sample_fraction).alias("set")
    )
    return sets.select("doc_id", "set.*")


def _count_unique_shingles(doc_sets: DataFrame) -> DataFrame:
    """Count, per digest, the sampled shingles that occur in no other set."""
    return (
        doc_sets.select("digest", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("last"))
        .filter(col("digest") == col("last"))
        .groupBy("digest")
        .agg(count("*").alias("own"))
    )


def _prefilter_candidates(
    docs: DataFrame, percent: int, shingle_words: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the ``members`` of all sets, and one doc_id for each set that may have a link.

    Counting unique shingles in a fraction of the hash range is enough to prune most sets. The rest
    remain candidates.
    """
    sample_fraction = _UNIQUE_SHINGLE_MARGIN * (100 - percent) / 100
    set_key_cols = ["digest", "check", "size"]
    size = col("size").cast("long")
    with Scratch(docs.sparkSession) as local_scratch:
        doc_sets = local_scratch.store(
            _build_shingle_sets(docs, shingle_words, sample_fraction)
        )
        sets = (
            doc_sets.filter(size > 0)
            .groupBy(*set_key_cols)
            .agg(F.min("doc_id").alias("set_id"))
        )
        sets = local_scratch.store(sets)
        members = doc_sets.join(sets, set_key_cols, "left").select(
            "doc_id",
            size.alias("n_shingles"),
            coalesce("set_id", "doc_id").alias("set_id"),
        )
        candidate_ids = (
            sets.join(_count_unique_shingles(doc_sets), "digest", "left")
            .filter(100 * (size - zeroifnull("own")) >= percent * size)
            .select(col("set_id").alias("doc_id"))
        )
        candidate_ids = broadcast_if_small(*scratch.store_counting(candidate_ids))
        return materialize(members.distinct()), candidate_ids


def _assign_initial_regions(
    sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return (region, set_id, size) rows such that any two linked sets share a region.

    This is prefix filtering. A shingle's pivot is the lowest set_id containing it. Shingles are
    ordered rarest first, and a set is assigned to the regions of its prefix: all but the last
    ``percent`` of its shingles. The first shingle two linked sets share is in both prefixes.
    Boilerplate sorts last, so it does not form a region.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(floor(log2(count("*"))).alias("frequency"), F.min("set_id").alias("pivot"))
        .filter(col("frequency") > 0)
    )
    # Materialize first so that Spark can apply skew join handling to very frequent shingles.
    shingle_stats = scratch.store(shingle_stats)
    suffix_window = Window.partitionBy("set_id").orderBy(
        desc("frequency"), desc("pivot")
    )
    in_prefix = 100 * F.sum("count").over(suffix_window) >= percent * col("size").cast(
        "long"
    )
    overlaps = scratch.store(
        postings.join(shingle_stats, "shingle")
        .groupBy("set_id", "size", "frequency", "pivot")
        .count()
        .withColumn("is_early", in_prefix)
        .groupBy("set_id", "size", "pivot")
        .agg(
            bool_or("is_early").alias("is_early"),
            (2 * F.sum("count") > col("size")).alias("is_nearest"),
        )
        .filter(col("is_early") | col("is_nearest"))
    )
    # Remap a pivot that is mostly contained in another, so near-duplicates are compared only once.
    pivot_mapping = (
        overlaps.filter("is_nearest").select("set_id", "pivot").toDF("pivot", "heir")
    )
    return (
        overlaps.filter("is_early")
        .join(pivot_mapping, "pivot", "left")
        .select(xxhash64(coalesce("heir", "pivot")).alias("region"), "set_id", "size")
        .distinct()
    )


def jaccard_join(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    spanning: bool = False,
    task_sets: int = 256,
) -> JaccardJoin:
    """Link documents whose ``shingle_set`` has a Jaccard similarity of at least ``percent``.

    Every link between distinct sets is found, and the threshold is inclusive. With ``spanning``,
    only enough links are kept to produce the same connected components, which avoids a quadratic
    number of links in large near-duplicate clusters. ``task_sets`` limits how many sets a task
    compares at once and does not affect the result.

    A null or wordless text matches nothing and forms its own set. Rows with the same integer
    ``doc_id`` are treated as duplicates of one document, and rows with a null id are dropped.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    with Scratch(docs.sparkSession) as scratch:
        members, candidate_ids = _prefilter_candidates(
            docs, percent, shingle_words, scratch
        )
        candidate_docs = docs.join(candidate_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )
        sets = _build_shingle_sets(candidate_docs, shingle_words).withColumnRenamed(
            "doc_id", "set_id"
        )
        sets = scratch.store(sets.select("set_id", "size", "shingles"))

        regions = _assign_initial_regions(sets, percent, scratch)
        raw_links = RegionJoin(sets, percent, task_sets, spanning, scratch).links(
            regions
        )
        links = raw_links.groupBy(
            least("left_id", "right_id").alias("left_id"),
            greatest("left_id", "right_id").alias("right_id"),
        ).agg(F.max("similarity").alias("similarity"))
        return JaccardJoin(members, materialize(links))
