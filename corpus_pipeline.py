"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the raw table directory. All
stages except the last preserve the input schema, whatever columns it has. Every stage accepts
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthlens.llm.decontamination import find_benchmark_overlap
from growthlens.llm.jaccard import jaccard_join
from growthlens.llm.jobs import MIN_QUALITY, learned_quality, build_default_targets
from growthlens.llm.mixing import compute_document_sizes, apply_mix_plan, plan_mix
from growthlens.llm.sharding import write_shards
from growthlens.llm.tables import read_corpus_table, exclude_documents
from growthlens.plans.lineage import Scratch
from growthlens.sources.outputs import new_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    return docs.filter(learned_quality(spark, sf_dir) >= MIN_QUALITY)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Documents with no words never match as duplicates and are kept. Rows with a null id are dropped.
    """
    join_result = jaccard_join(docs, spanning=True)
    duplicates = join_result.classes().filter(col("doc_id") != col("component_id"))
    canonical_docs = exclude_documents(docs, duplicates)
    if docs.count() == join_result.members.count():
        # All ids are unique and non-null, so skip dropDuplicates to avoid shuffling the text.
        return canonical_docs
    return canonical_docs.dropna(subset="doc_id").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps benchmark passages."""
    overlap = find_benchmark_overlap(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), slop=0
    )
    return exclude_documents(docs, overlap.per_document().filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, using each document at most twice.

    Documents with no words are dropped.
    """
    sizes = compute_document_sizes(docs)
    return apply_mix_plan(docs, plan_mix(sizes, build_default_targets(sizes)))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to size-limited shards and return the stored rows with a ``shard`` column."""
    return write_shards(docs, new_run_folder(spark, "shards"))[0]


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Intermediate results are materialized as Parquet and deleted once the next stage has used them.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return final_stage(spark, docs, sf_dir)
