"""Deduplicated ingestion of raw events into plain partitioned Parquet tables.

Redelivered events are exact duplicates, so they map to the same partition as the original. Each
batch looks up its event ids in its target partitions and appends only the new events. This also
makes batches idempotent, even after a failure that left a partial write.
"""

import json
import math
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count_if,
    from_json,
    lag,
    lit,
    make_dt_interval,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from growthlens.functions.periods import truncate_to_period
from growthlens.plans.lineage import Scratch
from growthlens.plans.skew import hot_keys
from growthlens.sources.files import Files
from growthlens.sources.outputs import empty_table
from growthlens.sources.tables import SCHEMAS

ROWS_PER_FILE = 2_000_000
LATE_AFTER_HOURS = 24

# Per-date event counts are approximate if a batch has more distinct dates than this.
_COUNTED_DATES = 10_000


class DatedTable:
    """An append-only event table partitioned by a date column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, {date_column} date"
        self.date_column = date_column
        self._files = Files(spark, path)

    def read(self) -> DataFrame:
        """Read all stored events."""
        if not self._files.is_folder(self.path):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append_unseen(
        self, events_df: DataFrame, date_counts: Mapping[str, int]
    ) -> None:
        """Deduplicate events and append those that are not already in the table.

        ``date_counts`` maps each ISO date to its event count. A single shuffle by date and bucket
        colocates each event with its duplicates and its stored id, and also sets the file layout.
        """
        if not date_counts:
            return
        combined_df = events_df.withColumn("_is_new", lit(True))
        target_partitions = {f"{self.date_column}={date}" for date in date_counts}
        existing_partitions = target_partitions.intersection(
            self._files.names(self.path)
        )
        if existing_partitions:
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            stored_df = reader.parquet(
                *[f"{self.path}/{name}" for name in existing_partitions]
            )
            matched_df = stored_df.join(
                events_df.select("event_id").distinct(), "event_id", "left_semi"
            )
            stored_ids_df = matched_df.select(
                "event_id", self.date_column, lit(False).alias("_is_new")
            )
            combined_df = combined_df.unionByName(
                stored_ids_df, allowMissingColumns=True
            )

        bucket_counts = {
            date: math.ceil(count / ROWS_PER_FILE)
            for date, count in date_counts.items()
        }
        num_tasks = min(
            sum(bucket_counts.values()),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        shuffle_keys = [self.date_column, "_lane"]
        previous_id = lag("event_id").over(
            Window.partitionBy(*shuffle_keys).orderBy("event_id", "_is_new")
        )
        new_events_df = (
            combined_df.withColumn("_lane", self._lane(bucket_counts))
            .repartition(num_tasks, *shuffle_keys)
            .withColumn("_is_copy", previous_id.eqNullSafe(col("event_id")))
            .filter(col("_is_new") & ~col("_is_copy"))
            .select(events_df.columns)
        )
        writer = new_events_df.write.mode("append").partitionBy(self.date_column)
        # With the default attempt id, the commit would also publish task files from a killed run.
        attempt_id = uuid4().int % 2**31
        writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
            self.path
        )

    def _lane(self, lanes: Mapping[str, int]) -> Column:
        """Return an event's hash bucket within its date. Each bucket is written as one file."""
        multi_bucket_json = json.dumps(
            {date: count for date, count in lanes.items() if count > 1}
        )
        iso_date = col(self.date_column).cast("string")
        num_buckets = try_element_at(
            from_json(lit(multi_bucket_json), "map<string,int>"), iso_date
        )
        return pmod(xxhash64("event_id"), coalesce(num_buckets, lit(1)))


def _deduplicate_hot_events(
    events_df: DataFrame, hot_event_ids: Sequence[int]
) -> DataFrame:
    """Deduplicate heavily redelivered events before the main shuffle to avoid skew."""
    if not hot_event_ids:
        return events_df
    is_hot = col("event_id").isin(*hot_event_ids)
    return events_df.filter(~is_hot).union(events_df.filter(is_hot).distinct())


def _date_counts_agg(date: Column) -> Column:
    """Return an aggregate of all ISO ``dates`` and their event ``counts``, counting null as a date.

    Unlike a ``groupBy``, this works with ``DataFrame.observe``. The set of dates is always
    complete; the counts come from a sketch, since they only determine the number of files per date.
    """
    counts = call_function(
        "approx_top_k", date, lit(_COUNTED_DATES), lit(_COUNTED_DATES)
    )
    return struct(
        collect_set(date).cast("array<string>").alias("dates"),
        counts.cast("array<struct<date:string,events:bigint>>").alias("counts"),
    )


def _parse_date_counts(metric: Row) -> dict[str, int]:
    """Convert an observed ``_date_counts_agg`` result to a mapping of date to event count."""
    return dict.fromkeys(metric["dates"], 1) | dict(metric["counts"])


class EventLandingZone:
    """Stores valid events by event date in ``accepted``, and invalid events in ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        raw_schema = SCHEMAS["user_events"]
        self.accepted = DatedTable(spark, f"{folder}/events", raw_schema, "event_date")
        self.quarantine = DatedTable(
            spark,
            f"{folder}/quarantine",
            f"{raw_schema}, reason string",
            "received_month",
        )

    def land(self, batch_df: DataFrame) -> None:
        """Validate, deduplicate and store a batch of raw events.

        Filters aren't pushed down to a micro-batch's source files. To avoid another scan, the pass
        that collects batch statistics also materializes the few invalid events, and the quarantine
        is written from those alone.
        """
        missing_user = col("user_id").isNull()
        missing_time = col("event_time").isNull()
        reason = (
            when(missing_user & missing_time, "missing_user_id_and_event_time")
            .when(missing_user, "missing_user_id")
            .otherwise("missing_event_time")
        )
        is_valid = ~missing_user & ~missing_time
        day = truncate_to_period("event_time", "day")
        month = truncate_to_period("received_at", "month")
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            hot_keys("event_id").alias("storms"),
            _date_counts_agg(when(is_valid, day)).alias("days"),
        )
        with Scratch(batch_df.sparkSession) as scratch:
            invalid_df, invalid_metrics = scratch.store_observing(
                observed_df.filter(~is_valid), months=_date_counts_agg(month)
            )
            hot_event_ids = observation.get["storms"]
            date_counts = {
                date: count
                for date, count in _parse_date_counts(observation.get["days"]).items()
                if date
            }

            accepted_df = _deduplicate_hot_events(
                batch_df.filter(is_valid), hot_event_ids
            )
            self.accepted.append_unseen(
                accepted_df.withColumn("event_date", day), date_counts
            )
            rejected_df = invalid_df.withColumns(
                {"reason": reason, "received_month": month}
            )
            self.quarantine.append_unseen(
                _deduplicate_hot_events(rejected_df, hot_event_ids),
                _parse_date_counts(invalid_metrics["months"]),
            )

    def arrivals(self) -> DataFrame:
        """Count accepted, quarantined and late accepted events per ``received_date``."""
        late_cutoff = col("event_time") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
        stored_df = self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        is_accepted = col("reason").isNull()
        return stored_df.groupBy(
            truncate_to_period("received_at", "day").alias("received_date")
        ).agg(
            count_if(is_accepted).alias("accepted_events"),
            count_if(~is_accepted).alias("quarantined_events"),
            count_if(is_accepted & (col("received_at") > late_cutoff)).alias(
                "late_events"
            ),
        )
