"""Data quality checks that return violations. An empty result means the check passed."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from revmatch.functions.classes import (
    is_cart_add,
    is_confirmed,
    is_intent,
    is_linked,
    is_page_view,
)
from revmatch.functions.money import ONE_CENT


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of `column` with their counts."""
    counts = _value_counts(df.filter(col(column).isNotNull()), column, "key_value")
    return counts.filter(col("n_records") > 1)


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the values of `column` not in `accepted` with their counts. Nulls are ignored."""
    return _value_counts(df.filter(~col(column).isin(*accepted)), column, "bad_value")


def check_not_null(
    df: DataFrame, key: str, required: Mapping[str, Column | bool]
) -> DataFrame:
    """Return one row per null in a required column.

    `required` maps each column name to the condition under which it must be non-null.
    """
    null_checks = [
        when(col(name).isNull() & cond, name) for name, cond in required.items()
    ]
    exploded = df.select(explode(array(*null_checks)), key).toDF(
        "column_name", "row_key"
    )
    return exploded.filter(col("column_name").isNotNull())


def required_properties() -> dict[str, Column]:
    """Map each event property to a predicate matching the event types that require it."""
    return {
        "url": is_page_view(),
        "traffic_source": is_page_view(),
        "product_id": is_cart_add() | is_intent(),
        "intent_value": is_intent(),
    }


def has_orphaned_reference() -> Column:
    """True if the payment references an event that is not, or is no longer, a purchase intent."""
    return is_linked() & col("event_id").isNull()


def has_amount_drift(tolerance: Decimal = ONE_CENT) -> Column:
    """True if a confirmed payment differs from the intent value by more than `tolerance`."""
    return is_confirmed() & (F.abs("amount_delta") > lit(tolerance))


def precedes_intent() -> Column:
    """True if the payment's timestamp is earlier than its intent's."""
    return col("tx_timestamp") < col("client_timestamp")


def check_ext_ids_resolve(reconciliation: DataFrame) -> DataFrame:
    """Return linked payments whose `ext_id` does not resolve to a purchase intent."""
    orphaned = reconciliation.filter(has_orphaned_reference())
    return orphaned.select("tx_id", "ext_id", "status", "server_amount")


def check_amount_drift(
    reconciliation: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return confirmed payments that differ from the intent value by more than `tolerance`.

    For an orphaned reference, the difference is the full payment amount.
    """
    mismatches = reconciliation.filter(has_amount_drift(tolerance))
    return mismatches.select(
        "tx_id", "ext_id", "server_amount", "intent_value", "amount_delta"
    )


def check_causality(reconciliation: DataFrame) -> DataFrame:
    """Return payments that precede their intent. No tolerance applies, so lag may be 0 minutes."""
    violations = reconciliation.filter(precedes_intent())
    return violations.select(
        "tx_id", "ext_id", "client_timestamp", "tx_timestamp", "lag_minutes"
    )


def causality_violation_count(reconciliation: DataFrame) -> DataFrame:
    """Count payments that precede their intent. Returns one row even if the count is zero."""
    return check_causality(reconciliation).agg(count("*").alias("causality_violations"))


def _value_counts(df: DataFrame, column: str, value_alias: str) -> DataFrame:
    counts = df.groupBy(col(column).alias(value_alias)).agg(
        count("*").alias("n_records")
    )
    return counts.select(lit(column).alias("column_name"), "*")
