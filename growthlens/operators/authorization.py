"""Payment authorization outcomes derived from the gateway event log.

``payments`` must have one row per ``transaction_id``; use ``unique_payments`` to deduplicate it.
``notices`` is the gateway event log, with ``transaction_id``, ``event_time``, ``event_type`` and
``reason_code``, and any number of rows per transaction. It is aggregated to one row per transaction
before any join, so retries cause neither join fan-out that inflates amounts nor data skew.

For tables with other column names, pass a ``columns`` mapping such as ``{"transaction_id": "id"}``.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    grouping,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from growthlens.functions.clock import MICROS_PER_MINUTE, micros_between
from growthlens.functions.numbers import safe_divide, total
from growthlens.functions.periods import truncate_to_period, periods_between
from growthlens.operators.naming import takes_column_names
from growthlens.operators.quality import non_null
from growthlens.operators.timeseries import with_previous_values
from growthlens.plans.lineage import materialize

AUTHORIZED = "authorized"
FAILED = "failed"

# Settlement statuses. A payment can be refunded or charged back only after it was authorized.
DECLINED = "declined"
REFUNDED = "refunded"
CHARGEBACK = "chargeback"
SETTLED_STATUSES = (AUTHORIZED, REFUNDED, CHARGEBACK)


@takes_column_names
def unique_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments by ``transaction_id``, assuming redelivered rows are identical.

    Spark prunes columns that are unused downstream, but falls back to a sort-based aggregation if
    any remaining column is a string, so derive flags and amounts from strings before this step.
    ``dropDuplicates`` would be equivalent, but Spark 4.1 fails on ``exceptAll`` for any DataFrame
    derived from it.
    """
    non_key_aggs = [
        first(name).alias(name) for name in payments.columns if name != "transaction_id"
    ]
    return payments.groupBy("transaction_id").agg(*non_key_aggs)


def is_finally_authorized() -> Column:
    """Check whether the latest authorization is also the latest event; false if there is none."""
    return coalesce(col("authorized_time") == col("final_time"), lit(False))


@takes_column_names
def final_status(
    notices: DataFrame, *extras: Column, success: str = AUTHORIZED
) -> DataFrame:
    """Return ``final_time``, the latest ``authorized_time`` and ``is_authorized`` per transaction.

    If several events share the latest timestamp, a ``success`` event takes precedence. Events with
    a null timestamp don't affect the status. ``extras`` are additional aggregate expressions over
    the transaction's events.
    """
    success_time = when(col("event_type") == success, col("event_time"))
    return (
        notices.groupBy("transaction_id")
        .agg(
            F.max("event_time").alias("final_time"),
            F.max(success_time).alias("authorized_time"),
            *extras,
        )
        .withColumn("is_authorized", is_finally_authorized())
    )


def get_merchant_attempts(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null merchant and creation time, and add a ``month`` column."""
    valid_payments = non_null(payments, "merchant_id", "created_at")
    return valid_payments.withColumn("month", truncate_to_period("created_at", "month"))


@takes_column_names
def with_outcome(payments: DataFrame, notices: DataFrame) -> DataFrame:
    """Add ``is_authorized`` to each payment, defaulting to false if it has no gateway events."""
    outcomes = final_status(notices).select("transaction_id", "is_authorized")
    return payments.join(outcomes, "transaction_id", "left").fillna(
        False, "is_authorized"
    )


def aggregate_monthly_totals(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts, authorizations and authorized ``base_amount`` by merchant and month."""
    is_authorized = col("is_authorized")
    return attempts.groupBy("merchant_id", "month").agg(
        count("*").alias("attempted_transactions"),
        count_if(is_authorized).alias("authorized_transactions"),
        total(when(is_authorized, col("base_amount"))).alias("processed_volume"),
    )


def with_authorization_rate(monthly_totals: DataFrame) -> DataFrame:
    """Add ``authorization_rate`` to the output of ``aggregate_monthly_totals``."""
    return monthly_totals.select(
        "merchant_id",
        "month",
        "attempted_transactions",
        "authorized_transactions",
        safe_divide("authorized_transactions", "attempted_transactions").alias(
            "authorization_rate"
        ),
        "processed_volume",
    )


@takes_column_names
def authorization_summary(payments: DataFrame, notices: DataFrame) -> DataFrame:
    """Build the monthly merchant summary from payments with a ``base_amount`` column.

    A payment with no gateway events still counts as an attempt.
    """
    attempts = with_outcome(get_merchant_attempts(payments), notices)
    return with_authorization_rate(aggregate_monthly_totals(attempts))


def compute_rate_changes(
    monthly_summary: DataFrame, threshold_pp: float = 5, adjacent_only: bool = False
) -> DataFrame:
    """Compare each row of ``authorization_summary`` with the merchant's previous month.

    The baseline is the latest earlier month with payments, or strictly the preceding calendar month
    if ``adjacent_only`` is set. ``is_drop`` flags a decrease of more than ``threshold_pp``
    percentage points. It is computed from exact counts to avoid floating-point error: in double
    precision, 0.85 - 0.90 is slightly below -0.05.
    """
    counts = monthly_summary.withColumns(
        {
            "attempted": col("attempted_transactions").cast("decimal(19,0)"),
            "authorized": col("authorized_transactions").cast("decimal(19,0)"),
        }
    )
    lagged_counts = with_previous_values(
        counts,
        ["merchant_id"],
        "month",
        month_before="month",
        attempted_before="attempted",
        authorized_before="authorized",
    )
    attempted = col("attempted")
    prev_attempted = col("attempted_before")
    if adjacent_only:
        is_adjacent = periods_between("month_before", "month", "month") == 1
        prev_attempted = when(is_adjacent, prev_attempted)

    # The change in percentage points is exactly `numerator / denominator`.
    numerator = (
        col("authorized") * prev_attempted - col("authorized_before") * attempted
    ) * 100
    denominator = attempted * prev_attempted
    threshold = Fraction(str(threshold_pp))
    is_drop = numerator * threshold.denominator < denominator * -threshold.numerator
    return lagged_counts.select(
        *monthly_summary.columns,
        safe_divide("authorized_before", prev_attempted).alias(
            "previous_month_authorization_rate"
        ),
        safe_divide(numerator, denominator).alias("authorization_rate_change_pp"),
        coalesce(is_drop, lit(False)).alias("is_drop"),
    )


def filter_rate_drops(rate_changes: DataFrame) -> DataFrame:
    """Return the rows of ``compute_rate_changes`` that are flagged as drops, for alerting."""
    return rate_changes.filter("is_drop").select(
        "merchant_id",
        "month",
        "authorization_rate",
        "previous_month_authorization_rate",
        "authorization_rate_change_pp",
    )


@takes_column_names
def drop_breakdown(
    payments: DataFrame, notices: DataFrame, by: str, threshold_pp: float = 5
) -> DataFrame:
    """Break down each authorization rate drop by a payment dimension.

    Returns ``attempts`` and ``lost`` (unauthorized) payments per dimension value, for both the drop
    month and its baseline month. ``loss_pp`` is the lost payments' share of all the merchant's
    payments in percentage points, so its differences from ``previous_loss_pp`` sum to the drop.
    """
    dimension_counts = materialize(
        with_outcome(get_merchant_attempts(payments), notices)
        .groupBy("merchant_id", "month", by)
        .agg(
            count("*").alias("attempts"), count_if(~col("is_authorized")).alias("lost")
        )
    )
    monthly_totals = dimension_counts.groupBy("merchant_id", "month").agg(
        F.sum("attempts").alias("attempted_transactions"),
        F.sum(col("attempts") - col("lost")).alias("authorized_transactions"),
    )

    # A month can be both a drop month and the baseline for the next month's drop.
    current_drop_month = when(col("is_drop"), col("month"))
    next_drop_month = lead(current_drop_month).over(
        Window.partitionBy("merchant_id").orderBy("month")
    )
    comparison_months = (
        compute_rate_changes(monthly_totals, threshold_pp)
        .withColumn("drops", array(current_drop_month, next_drop_month))
        .withColumn("drop_month", explode(array_compact("drops")))
    )
    is_current = col("month") == col("drop_month")
    attempts, lost = col("attempts"), col("lost")
    loss_pp = safe_divide(lost * 100, "attempted_transactions")
    return (
        dimension_counts.join(comparison_months, ["merchant_id", "month"])
        .groupBy("merchant_id", "drop_month", by)
        .agg(
            total(when(is_current, attempts)).alias("attempts"),
            total(when(is_current, lost)).alias("lost"),
            total(when(~is_current, attempts)).alias("previous_attempts"),
            total(when(~is_current, lost)).alias("previous_lost"),
            total(when(is_current, loss_pp)).alias("loss_pp"),
            total(when(~is_current, loss_pp)).alias("previous_loss_pp"),
        )
        .withColumnRenamed("drop_month", "month")
    )


def build_rate_cube(
    attempts: DataFrame, merchants: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute attempts, authorizations and authorization rate for every combination of dimensions.

    Each dimension is a column of ``attempts`` (which must have ``is_authorized``) or ``merchants``.
    ``grouped_by`` lists each row's grouping set, which distinguishes subtotals from null values.
    """
    attempt_dimensions = [name for name in dimensions if name in attempts.columns]
    attempted = F.sum("attempted")
    authorized = F.sum("authorized")
    grouping_labels = [when(grouping(name) == 0, name) for name in dimensions]
    return (
        attempts.groupBy("merchant_id", *attempt_dimensions)
        .agg(
            count("*").alias("attempted"), count_if("is_authorized").alias("authorized")
        )
        .join(merchants, "merchant_id", "left")
        .cube(*dimensions)
        .agg(
            concat_ws(",", *grouping_labels).alias("grouped_by"),
            attempted.alias("attempted_transactions"),
            authorized.alias("authorized_transactions"),
            safe_divide(authorized, attempted).alias("authorization_rate"),
        )
    )


@takes_column_names
def fanout_audit(payments: DataFrame, notices: DataFrame) -> DataFrame:
    """Compare the correct authorized volume with the volume inflated by join fan-out.

    The correct volume counts each payment once if its final status is authorized. The naive volume
    counts it once per authorization event, as a direct join of the two tables would. Every merchant
    and month with an authorization is included, even if none was final. Amounts are not
    currency-converted.
    """
    authorization_count = count_if(col("event_type") == AUTHORIZED).alias(
        "authorizations"
    )
    outcomes = final_status(notices, authorization_count).filter(
        col("authorizations") > 0
    )
    correct_volume = total(when(col("is_authorized"), col("amount")))
    naive_volume = total(col("amount") * col("authorizations"))
    return (
        get_merchant_attempts(payments)
        .join(outcomes, "transaction_id")
        .groupBy("merchant_id", "month")
        .agg(
            correct_volume.alias("correct_authorized_volume"),
            naive_volume.alias("naive_authorized_volume"),
            (naive_volume - correct_volume).alias("volume_difference"),
        )
    )


@takes_column_names
def retry_recovery(payments: DataFrame, notices: DataFrame, by: str) -> DataFrame:
    """Compute the recovery rate of failed payments by dimension and first-failure ``reason_code``.

    Ties for the first failure are broken by the lowest reason code, with nulls last.
    ``avg_recovery_minutes`` is measured from the first failure to the final authorization.
    """
    reason_code = col("reason_code")
    failure = struct(
        "event_time", reason_code.isNull().alias("unexplained"), reason_code
    )
    first_failure = F.min(when(col("event_type") == FAILED, failure)).alias("failure")
    failed_transactions = non_null(
        final_status(non_null(notices, "event_time"), first_failure), "failure"
    )
    recovery_micros = micros_between("failure.event_time", "final_time").cast(
        "decimal(19,0)"
    )
    recovered_count = count_if("is_authorized")
    total_recovery_micros = F.sum(when(col("is_authorized"), recovery_micros))
    return (
        payments.join(failed_transactions, "transaction_id")
        .groupBy(by, col("failure.reason_code").alias("reason_code"))
        .agg(
            count("*").alias("failed_payments"),
            recovered_count.alias("recovered_payments"),
            safe_divide(recovered_count, count("*")).alias("recovery_rate"),
            safe_divide(
                total_recovery_micros, recovered_count * float(MICROS_PER_MINUTE)
            ).alias("avg_recovery_minutes"),
        )
    )


@takes_column_names
def reconcile(payments: DataFrame, notices: DataFrame) -> DataFrame:
    """Return mismatches between settlement ``status`` and the gateway log, with their ``issue``."""
    booked_payments = payments.withColumn("is_booked", lit(True))
    outcomes = final_status(non_null(notices, "event_time"))
    status = col("status")
    is_authorized = col("is_authorized")
    issue = (
        when(col("is_booked").isNull(), "no_payment")
        .when(col("final_time").isNull(), "no_events")
        .when(status == DECLINED, when(is_authorized, "declined_but_authorized"))
        .when(
            status.isin(*SETTLED_STATUSES),
            when(~is_authorized, "settled_without_authorization"),
        )
        .otherwise("unknown_status")
    )
    joined_df = booked_payments.join(outcomes, "transaction_id", "full").select(
        "transaction_id", issue.alias("issue"), "merchant_id", "status", "final_time"
    )
    return non_null(joined_df, "issue")


@takes_column_names
def status_history(notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transaction's ``status``.

    Each row has a ``version``, ``valid_from`` and ``valid_to``. ``valid_to`` is exclusive, and null
    for the current status. For events with the same timestamp, an authorization takes precedence,
    followed by the lowest event type. Consecutive duplicate statuses are first removed within each
    day, so the per-transaction window processes little more than the actual status changes.
    """

    def drop_consecutive_duplicates(
        df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        prev_status = lag(struct("status")).over(
            Window.partitionBy(*partition_cols).orderBy("valid_from")
        )
        flagged_df = df.withColumn("repeats", prev_status.eqNullSafe(struct("status")))
        return flagged_df.filter(~col("repeats"))

    event_type = col("event_type")
    status = when(bool_or(event_type == AUTHORIZED), AUTHORIZED).otherwise(
        F.min(event_type)
    )
    statuses = (
        non_null(notices, "event_time")
        .groupBy("transaction_id", col("event_time").alias("valid_from"))
        .agg(status.alias("status"))
    )
    daily_changes = drop_consecutive_duplicates(
        statuses, "transaction_id", truncate_to_period("valid_from", "day")
    )
    transaction_window = Window.partitionBy("transaction_id").orderBy("valid_from")
    return drop_consecutive_duplicates(daily_changes, "transaction_id").select(
        "transaction_id",
        row_number().over(transaction_window).cast("long").alias("version"),
        "status",
        "valid_from",
        lead("valid_from").over(transaction_window).alias("valid_to"),
    )
