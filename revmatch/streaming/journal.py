"""Correctable streaming state, stored as a changelog of insertions and retractions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from revmatch.sources.store import Snapshot, Transaction

# Signed row multiplicity: positive for insertions, negative for retractions.
WEIGHT_COLUMN = "times"


def net(changes: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop rows whose net weight is zero."""
    data_columns = [name for name in changes.columns if name != WEIGHT_COLUMN]
    return (
        changes.groupBy(*data_columns)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
        .filter(col(WEIGHT_COLUMN) != 0)
    )


@dataclass(frozen=True)
class Changelog:
    """An append-only table of weighted changes, looked up by `key`.

    A sum over its rows, weighted by `WEIGHT_COLUMN`, equals the same sum over the current rows.
    Totals can therefore be updated incrementally from each batch's changes, and a redelivery is
    a no-op.
    """

    name: str
    key: str

    def record(self, transaction: Transaction, changes: DataFrame) -> DataFrame:
        """Append changes and return the written rows."""
        transaction.declare(self.name, changes, sorted_by=self.key)
        return transaction.append(self.name, changes)

    def lookup(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return all changes for `keys`. Apply `net` to get the current rows."""
        return snapshot.lookup(self.name, self.key, keys)

    def replace(
        self, transaction: Transaction, keys: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        """Replace the current rows for `keys` with `new_rows`, and return the resulting changes."""
        insertions = new_rows.withColumn(WEIGHT_COLUMN, lit(1).cast("long"))
        if self.name not in transaction:
            return self.record(transaction, insertions)
        retractions = self.lookup(transaction, keys).withColumn(
            WEIGHT_COLUMN, -col(WEIGHT_COLUMN)
        )
        return self.record(transaction, net(insertions.unionByName(retractions)))
