"""Detect skewed entities whose event bursts are too large for a single task.

Grouping by entity and time slot only distributes a hot key if its events are spread over time, so
the slots of entities with bursts are split further. This affects the query plan, never the result.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    sqrt,
    when,
)

from growthlens.functions.clock import micros_between, time_bucket

_SAMPLE_FRACTION = 1 / 128
_MIN_BURST_EVENTS = 2000
_MAX_ENTITIES = 100


def estimate_burst_splits(
    events: DataFrame,
    entity: str,
    time: str,
    slot_width: timedelta,
    observation: Observation | None = None,
) -> Column:
    """Estimate the number of splits per time slot for each row's entity from a sample of events.

    The estimate balances the rows per split in the entity's largest slot against its total number
    of splits, since either may have to fit in one task. It is 1 for all but the 100 most skewed
    entities. ``observation`` records the estimated total event count as ``events``.
    """
    sample = events.select(entity, time).sample(_SAMPLE_FRACTION, seed=0).dropna()
    slot_counts = sample.groupBy(entity, time_bucket(time, slot_width)).count()
    peak_events = F.max("count") / _SAMPLE_FRACTION
    entity_stats = slot_counts.groupBy(entity).agg(
        ceil(sqrt(peak_events / count("*"))).alias("_parts"),
        peak_events.alias("_peak"),
        (F.sum("count") / _SAMPLE_FRACTION).alias("_events"),
    )
    if observation is not None:
        entity_stats = entity_stats.observe(
            observation, coalesce(F.sum("_events"), lit(0)).alias("events")
        )
    hot_keys = (
        entity_stats.drop("_events")
        .filter((col("_peak") >= _MIN_BURST_EVENTS) & (col("_parts") > 1))
        .orderBy(desc("_peak"))
        .take(_MAX_ENTITIES)
    )
    split_cases = [
        when(col(entity) == key, num_splits) for key, num_splits, _ in hot_keys
    ]
    return coalesce(*split_cases, lit(1))


def slot_split_index(time: str, slot_width: timedelta, num_splits: Column) -> Column:
    """Divide the row's ``slot`` into equal-width splits and return the index containing ``time``."""
    return floor(
        micros_between("slot", time)
        / (slot_width / timedelta(microseconds=1))
        * num_splits
    )
