"""Operators for pairing adjacent rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    struct,
)

from growthlens.plans.ordering import with_position


def swap_pairs(
    df: DataFrame,
    key: str,
    name: str,
    mode: Literal["position", "id"] = "position",
    by: Sequence[str] = (),
) -> DataFrame:
    """Swap ids and names within each pair of rows; an unpaired row keeps its own values.

    In ``"position"`` mode, rows are ordered by their unique ``key`` and paired first with second,
    third with fourth and so on. In ``"id"`` mode, an odd key is paired with ``key + 1``.
    Returns ``original_id``, ``swapped_id``, ``original_name`` and ``swapped_name``.
    """
    projected = df.select(*by, key, name)
    if mode == "position":
        paired = with_position(projected, [key], by).withColumn(
            "_pair", shiftright("position", 1)
        )
    elif mode == "id":
        paired = projected.withColumn("_pair", shiftright(key, 1) + pmod(key, lit(2)))
    else:
        raise ValueError(f"mode must be 'position' or 'id', not {mode!r}")
    current_row = struct(key, name)
    pair_window = Window.partitionBy(*by, "_pair").orderBy(key)
    partner_row = coalesce(
        lead(current_row).over(pair_window),
        lag(current_row).over(pair_window),
        current_row,
    )
    return paired.withColumn("_partner", partner_row).select(
        *by,
        col(key).alias("original_id"),
        col("_partner")[key].alias("swapped_id"),
        col(name).alias("original_name"),
        col("_partner")[name].alias("swapped_name"),
    )
