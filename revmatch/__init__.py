"""Reconcile a shop's client event feed with its payment ledger on Apache Spark.

Client events record purchase intents, and the ledger records actual payments. This package loads
both feeds, matches each payment to its purchase intent, builds and validates the marts, and audits
the discrepancies. See the README for an overview of the subpackages.
"""

__version__ = "0.1.0"
