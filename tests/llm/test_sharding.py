from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length

from growthlens.llm.sharding import Directory, write_shards
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import assert_rows, collect_rows


def split(entries: list[tuple], max_bytes: int, shard: int = 1) -> list[tuple]:
    """Assign (key, hash, bytes) entries to shards by recursive extendible hashing."""
    if (
        sum(size for _, _, size in entries) <= max_bytes
        or len({h for _, h, _ in entries}) == 1
    ):
        return [(key, shard) for key, _, _ in entries]
    shift = 64 - shard.bit_length()
    buckets = (
        [entry for entry in entries if entry[1] >> shift & 1 == bit] for bit in (0, 1)
    )
    return [
        row
        for bit, bucket in enumerate(buckets)
        for row in split(bucket, max_bytes, 2 * shard + bit)
    ]


def test_only_oversized_buckets_are_split(frame):
    rng = Random(0)
    rows = [(doc_id, "é" * rng.choice([0, 5, 50, 300, 500])) for doc_id in range(300)]
    docs = frame(
        DOCS_SCHEMA,
        rows + [(None, "x"), (-1, None), (-2, "x" * 5000)] + [(-3, "xx")] * 600,
    )
    entries = collect_rows(
        docs.selectExpr("doc_id", "xxhash64(doc_id)", "nvl(octet_length(text), 0)")
    )
    directory = Directory.build(docs, max_bytes=1000)
    assert_rows(directory.assign(docs).drop("text"), split(entries, 1000))
    oversized_shards = directory.shards.filter("n_bytes > 1000").select(
        "n_rows", "n_bytes", "oversized"
    )
    assert_rows(oversized_shards, [(1, 5000, True), (600, 1200, True)])


def test_written_shards_match_input_rows(frame, tmp_path):
    rows = [(i % 90, "x" * i) for i in range(100)] + [(None, None)]
    docs = frame(DOCS_SCHEMA, rows).withColumn("shard", lit("stale"))
    written_df, shards = write_shards(docs, str(tmp_path), max_bytes=1000)
    assert_rows(written_df.drop("shard"), rows)
    shard_sizes = written_df.groupBy("shard").agg(
        count("*"), F.sum(octet_length("text"))
    )
    assert_rows(shards.select("shard", "n_rows", "n_bytes"), collect_rows(shard_sizes))
    assert len(list(tmp_path.glob("documents/shard=*"))) == shards.count() > 4
