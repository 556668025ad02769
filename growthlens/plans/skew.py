"""Salted joins for skewed keys, for cases where pre-aggregation is not possible.

Adaptive query execution (AQE) splits a skewed partition only at map task boundaries, and only
above its size thresholds. Salting always spreads the hottest keys; AQE handles the remaining skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    call_function,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from growthlens.functions.numbers import as_column

# A key is hot if it has at least 1% of the rows, and enough rows to be worth salting.
_MAX_HOT_KEYS = 100
_MIN_HOT_ROWS = 1000
_MAX_TRACKED_KEYS = 1500

# Together with the number of hot keys, this bounds the rows that salting adds to a lookup table.
_MAX_SALTS = 1000


def hot_keys(key: Column | str) -> Column:
    """Return an aggregate that finds hot key values in one pass, using a frequent-items sketch."""
    sketch_args = lit(_MAX_HOT_KEYS), lit(_MAX_TRACKED_KEYS)
    top_k = call_function("approx_top_k", as_column(key), *sketch_args)
    min_count = greatest(count(key) / _MAX_HOT_KEYS, lit(_MIN_HOT_ROWS))
    return array_compact(
        F.filter(top_k, lambda entry: entry["count"] >= min_count)["item"]
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hot_values: Sequence,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, salting the ``hot_values``.

    Rows with a hot or null key are salted with a hash of ``row_id``, and the lookup rows of hot
    keys are replicated for every salt. The choice of ``hot_values`` does not affect the result.
    """
    num_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    is_hot = col(join_key).isin(*hot_values) if hot_values else lit(False)
    salt = when(
        is_hot | col(join_key).isNull(), pmod(F.hash(row_id), lit(num_salts))
    ).otherwise(0)
    lookup_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", salt)
        .join(
            lookup_df.withColumn("_salt", explode(lookup_salts)),
            [join_key, "_salt"],
            how,
        )
        .drop("_salt")
    )
