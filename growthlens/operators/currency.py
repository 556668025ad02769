"""Currency conversion using daily exchange rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    lead,
    lit,
    when,
)

from growthlens.functions.numbers import total
from growthlens.functions.periods import truncate_to_period
from growthlens.operators.authorization import unique_payments
from growthlens.operators.quality import non_null

# Enough for 100 currencies over 25 years; larger tables use a shuffle join.
MAX_BROADCAST_RATES = 1_000_000


class ConflictingRatesError(ValueError):
    """Raised when a currency has several rates for one day, which would duplicate payment rows."""


def validate_rates(
    rates: DataFrame,
    rate: str = "rate_to_eur",
    max_broadcast: int = MAX_BROADCAST_RATES,
) -> DataFrame:
    """Validate that there is at most one rate per ``rate_date`` and ``currency``.

    Returns those two columns and ``rate``, ready for ``convert_currency``. The same pass counts
    the rates, and a broadcast hint is added only if there are at most ``max_broadcast`` rows.
    """
    daily_rates = rates.groupBy("rate_date", "currency").agg(
        F.min(rate).alias("rate"), (F.min(rate) < F.max(rate)).alias("conflicts")
    )
    conflict_label = when(col("conflicts"), concat_ws(" on ", "currency", "rate_date"))
    row_count, sample_conflict = daily_rates.agg(
        count("*"), F.min(conflict_label)
    ).first()
    if sample_conflict is not None:
        raise ConflictingRatesError(f"more than one rate for {sample_conflict}")
    lookup = daily_rates.drop("conflicts")
    return broadcast(lookup) if row_count <= max_broadcast else lookup


def convert_currency(
    payments: DataFrame,
    rates: DataFrame,
    base: str = "EUR",
    *,
    amount: str = "amount",
    currency: str = "currency",
    time: str = "created_at",
) -> DataFrame:
    """Add the unrounded ``base_amount``, using the output of ``validate_rates``.

    Amounts in the base currency need no rate. For other currencies, ``base_amount`` is null unless
    a rate matches both the currency and the date; there is no fallback to another day's rate.
    """
    lookup = rates.select("rate_date", "currency", "rate").toDF(
        "_day", "_currency", "_rate"
    )
    join_condition = (col(time).cast("date") == col("_day")) & (
        col(currency) == col("_currency")
    )
    rate = col("_rate")
    identity_rate = lit(1).cast(lookup.schema["_rate"].dataType)
    effective_rate = when(col(currency) == base, identity_rate).otherwise(rate)
    return payments.join(lookup, join_condition, "left").select(
        *payments.columns, (col(amount) * effective_rate).alias("base_amount")
    )


def summarize_missing_rates(converted: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarize payments that ``convert_currency`` found no rate for, by ``month`` and ``currency``.

    Returns their count and total ``amount``. ``estimated_payments`` counts those with an earlier
    rate for their currency; the most recent such rate, however old, is used to compute
    ``estimated_base_amount``. ``max_rate_age_days`` is the age of the stalest rate used.
    Redelivered payments are deduplicated.
    """
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    # Only the few rates followed by a day with no rate can serve as fallbacks.
    fallback_rates = (
        rates.withColumn("_next_quote", coalesce(next_rate_date, lit(date.max)))
        .filter(datediff("_next_quote", "rate_date") > 1)
        .withColumnRenamed("currency", "_quoted")
    )
    payment_date = col("created_at").cast("date")
    join_conditions = [
        col("currency") == col("_quoted"),
        payment_date > col("rate_date"),
        payment_date < col("_next_quote"),
    ]
    unconverted = non_null(converted, "amount").filter(col("base_amount").isNull())
    return (
        unique_payments(unconverted.join(fallback_rates, join_conditions, "left"))
        .groupBy(truncate_to_period("created_at", "month").alias("month"), "currency")
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("amount"),
            count("rate").alias("estimated_payments"),
            total(col("amount") * col("rate")).alias("estimated_base_amount"),
            F.max(datediff(payment_date, "rate_date")).alias("max_rate_age_days"),
        )
    )
