"""Predicates on staged event and payment columns, and revenue classification."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from revmatch import vocabulary


def is_page_view() -> Column:
    """Check whether the event is a page view."""
    return col("event_name") == vocabulary.PAGE_VIEW


def is_cart_add() -> Column:
    """Check whether the event is an add-to-cart."""
    return col("event_name") == vocabulary.ADD_TO_CART


def is_intent() -> Column:
    """Check whether the event is a purchase intent, the only type that a payment can match."""
    return col("event_name") == vocabulary.PURCHASE_INTENT


def is_completed() -> Column:
    """Check whether the payment settled."""
    return col("status") == vocabulary.COMPLETED


def is_failed() -> Column:
    """Check whether the payment was declined."""
    return col("status") == vocabulary.FAILED


def is_linked() -> Column:
    """Check whether the payment references a client event, even one that does not exist."""
    return col("ext_id").isNotNull()


def is_confirmed() -> Column:
    """Check whether the payment is both completed and linked to a client event."""
    return is_completed() & is_linked()


def is_failed_intent() -> Column:
    """Check for a failed but linked payment, which the client may count as revenue (overcount)."""
    return is_failed() & is_linked()


def is_unattributed() -> Column:
    """Check for a completed payment with no client event link (undercount, or ghost revenue)."""
    return is_completed() & ~is_linked()


def is_anomaly() -> Column:
    """Check whether the payment has a revenue class other than confirmed revenue."""
    return is_failed() | is_unattributed()


def revenue_class() -> Column:
    """Return one of the four revenue classes, or null if the payment has no final status.

    The class depends on whether a link is present, not on whether it matches an event. A dangling
    link is a referential integrity error, which the quality checks report.
    """
    return (
        when(is_confirmed(), vocabulary.CONFIRMED_REVENUE)
        .when(is_failed_intent(), vocabulary.INTENT_BUT_FAILED)
        .when(is_unattributed(), vocabulary.UNATTRIBUTED_SERVER_TX)
        .when(is_failed(), vocabulary.FAILED_UNATTRIBUTED)
    )
