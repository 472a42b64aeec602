"""Categorical values shared by the two feeds and the marts. All are compared by exact match."""

# Client event names, in funnel order.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE_INTENT = "purchase_intent"
EVENT_NAMES = (PAGE_VIEW, ADD_TO_CART, PURCHASE_INTENT)

# Terminal payment statuses. The ledger also contains others, such as pending or refunded.
COMPLETED = "completed"
FAILED = "failed"
PAYMENT_STATUSES = (COMPLETED, FAILED)

# Revenue classes, determined by a payment's status and whether it has a link to a client event.
CONFIRMED_REVENUE = "confirmed_revenue"
INTENT_BUT_FAILED = "intent_but_failed"
UNATTRIBUTED_SERVER_TX = "unattributed_server_tx"
FAILED_UNATTRIBUTED = "failed_unattributed"
REVENUE_CLASSES = (
    CONFIRMED_REVENUE,
    INTENT_BUT_FAILED,
    UNATTRIBUTED_SERVER_TX,
    FAILED_UNATTRIBUTED,
)

# Label of the summary row that covers all of a day's payments.
DAY_TOTAL = "TOTAL"
