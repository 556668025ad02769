"""Size-bounded sharding with extendible hashing, using built-in Spark expressions.

A shard holds the rows whose key hash starts with the shard's prefix. A bucket is split on the next
bit only if it exceeds the byte limit (Fagin et al., "Extendible Hashing", 1979). A row's shard thus
depends only on its key and the directory, and shards within the limit stay stable as data grows.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from growthlens.plans.broadcast import broadcast_if_small
from growthlens.plans.lineage import Scratch, materialize_observing
from growthlens.sources.outputs import write_table

MAX_SHARD_BYTES = 2**25

_HASH_BITS = 62
# Extra hash bits resolved per pass over the keys, beyond what a uniform distribution would need.
_BITS_PER_PASS = 3


def _hash_key(key: str) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS).alias("hash")


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value.cast("long"), bits)


def _hash_prefix(depth: Column) -> Column:
    return _shift_right(col("hash"), _HASH_BITS - depth)


def text_bytes() -> Column:
    """Return the row size used for sharding: the UTF-8 byte length of its text, or 0 for null."""
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _compute_buckets(entries: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Return the buckets at ``depths`` whose parent was split, flagging those to split further."""

    def aggregate_stats(df: DataFrame, *group_cols: Column | str) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
        return df.groupBy(*group_cols).agg(
            *sums, F.min("hash").alias("hash"), F.max("top").alias("top")
        )

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    deepest_buckets = aggregate_stats(entries, _hash_prefix(lit(depths[-1])))
    ancestors = deepest_buckets.withColumn("depth", explode(lit(list(depths))))
    buckets = aggregate_stats(
        ancestors, "depth", _hash_prefix(col("depth")).alias("prefix")
    )
    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_stats = (
        F.sum("n_bytes").over(siblings),
        F.min("hash").over(siblings),
        F.max("top").over(siblings),
    )
    return buckets.select(
        "depth",
        "prefix",
        "n_rows",
        "n_bytes",
        should_split(col("n_bytes"), col("hash"), col("top")).alias("splits"),
        ((col("depth") == 0) | should_split(*parent_stats)).alias("exists"),
    ).filter("exists")


@dataclass(frozen=True)
class Directory:
    """An extendible hashing directory that maps a table's keys to shards.

    ``shards`` has one row per non-empty shard: its local ``depth``, its ``prefix`` of that many
    bits, its ID ``shard`` (a 1 bit followed by the prefix), n_rows, n_bytes and an ``oversized``
    flag. The directory has one slot per hash prefix of ``global_depth`` bits.
    """

    shards: DataFrame
    key: str
    global_depth: int

    @classmethod
    def build(
        cls, docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
    ) -> "Directory":
        """Build a directory by splitting buckets until each has at most ``max_bytes`` of text.

        The limit is inclusive, and duplicate rows count towards it. Rows with the same key share a
        shard, and null is treated as a regular key. A key that exceeds the limit by itself gets its
        own ``oversized`` shard. An empty table has no shards.
        """
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        with Scratch(docs.sparkSession) as scratch:
            row_sizes = docs.select(_hash_key(key), text_bytes().alias("n_bytes"))
            stored_sizes, metrics = scratch.store_observing(
                row_sizes, total=F.sum("n_bytes")
            )
            entries = stored_sizes.withColumns({"top": col("hash"), "n_rows": lit(1)})
            uniform_depth = ((metrics["total"] or 0) // max_bytes).bit_length()
            depths, pending, leaf_buckets = (
                range(uniform_depth + _BITS_PER_PASS),
                entries,
                [],
            )
            while True:
                is_unresolved = col("splits") & (col("depth") == depths[-1])
                buckets, metrics = scratch.store_observing(
                    _compute_buckets(pending, depths, max_bytes),
                    open=count_if(is_unresolved),
                )
                leaf_buckets.append(buckets.filter(~col("splits")))
                if not metrics["open"]:
                    break
                prefixes = broadcast_if_small(
                    buckets.filter(is_unresolved).select("prefix"), metrics["open"]
                )
                matches_prefix = _hash_prefix(lit(depths[-1])) == col("prefix")
                pending = entries.join(prefixes, matches_prefix, "left_semi")
                depths = range(
                    depths.stop, min(depths.stop + _BITS_PER_PASS, _HASH_BITS + 1)
                )

            shards = reduce(DataFrame.union, leaf_buckets).select(
                (_shift_left(lit(1), col("depth")) + col("prefix")).alias("shard"),
                "depth",
                "prefix",
                "n_rows",
                "n_bytes",
                (col("n_bytes") > max_bytes).alias("oversized"),
            )
            shards, metrics = materialize_observing(shards, count=count("*"))
        return cls(shards, key, metrics["count"].bit_length())

    def slots(self) -> DataFrame:
        """Return the mapping from each directory ``slot`` to its shards.

        A shard shallower than the global depth spans several slots. The few deeper shards share a
        slot, so that two large rows with similar hashes can't repeatedly double the directory.
        """
        free_bits = greatest(self.global_depth - col("depth"), lit(0))
        excess_bits = greatest(col("depth") - self.global_depth, lit(0))
        first_slot = _shift_left(_shift_right(col("prefix"), excess_bits), free_bits)
        slots = sequence(first_slot, first_slot + _shift_left(lit(1), free_bits) - 1)
        return self.shards.select(
            explode(slots).alias("slot"), "depth", "prefix", "shard"
        )

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard`` column, replacing any existing column of that name.

        The shard is null for a new key whose bucket was empty when the directory was built.
        """
        rows = docs.drop("shard").select(struct("*").alias("row"), _hash_key(self.key))
        slots = broadcast_if_small(self.slots(), 2 ** (self.global_depth + 1))
        in_slot = _hash_prefix(lit(self.global_depth)) == col("slot")
        in_shard = _hash_prefix(col("depth")) == col("prefix")
        return rows.join(slots, in_slot & in_shard, "left").select("row.*", "shard")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """Write ``documents``, partitioned by shard, and the ``shards`` table under ``output_dir``.

    Returns both tables as read back from storage. ``shards`` is written last, so it also serves as
    a completion marker. Existing tables are never overwritten.
    """
    directory = Directory.build(docs, max_bytes, key)
    # Unlike a plain repartition, rebalancing can split an oversized shard across several tasks.
    sharded_docs = directory.assign(docs).hint("rebalance", "shard")
    sharded_docs.write.partitionBy("shard").parquet(
        f"{output_dir}/documents", compression="zstd"
    )
    shards = write_table(directory.shards, f"{output_dir}/shards")
    return (
        docs.sparkSession.read.schema(sharded_docs.schema).parquet(
            f"{output_dir}/documents"
        ),
        shards,
    )
