"""Read and filter the corpus tables.

``documents`` has doc_id, text, lang and source; ``labels`` has doc_id and quality for a subset of
the documents; ``benchmark`` has the item_id and text of evaluation items.
"""

from pyspark.sql import DataFrame, SparkSession

from growthlens.plans.broadcast import broadcast_if_small
from growthlens.plans.lineage import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns, preserving any corpus-specific metadata."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``excluded`` on ``doc_id``, broadcasting small ID sets to avoid shuffling texts."""
    ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
