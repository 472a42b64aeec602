"""Shared DataFrame helpers for column aliasing, null-safe joins and checkpointing."""

from collections.abc import Callable, Sequence
from functools import reduce, wraps
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from revmatch.session import configured
from revmatch.sources.scratch import create_scratch_folder, scratch_scope

_STEP_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch of texts to Python creates several off-heap copies of it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class AliasedFrame:
    """An input DataFrame with its columns aliased to avoid collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.columns = [f"_carried_{index}" for index in range(len(self._names))]
        self.rows = df.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        return col(self.name_of(name))

    def name_of(self, name: str) -> str:
        """Return the internal alias of an input column."""
        for original, alias in zip(self._names, self.columns):
            if original.lower() == name.lower():
                return alias
        raise ValueError(
            f"The table needs a column {name}; it has {', '.join(self._names)}"
        )

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Restore the input column names, replacing or appending the columns in `results`."""
        input_names = {name.lower() for name in self._names}
        restored_columns = [
            results.get(name.lower(), col(alias)).alias(name)
            for name, alias in zip(self._names, self.columns)
        ]
        new_columns = [
            column.alias(name)
            for name, column in results.items()
            if name not in input_names
        ]
        return df.select(*restored_columns, *new_columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality.

    Spark reshuffles both sides of a null-safe join, even a side that was just grouped by the join
    keys. This lets adaptive query execution split a skewed key across many tasks.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(name)) for key, name in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_to_texts(
    texts: DataFrame, doc_metadata: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join narrow per-document metadata to texts, using a shuffle hash join to avoid sorting them.

    The metadata is never broadcast. It grows with the corpus, and it compresses so well that
    Spark's estimate, based on file size, says little about its size in memory.
    """
    return null_safe_join(texts, doc_metadata.hint("shuffle_hash"), keys, how)


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared scratch directory and clean up its shuffle files."""
    return _write(df, create_scratch_folder(df.sparkSession, "step"))


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to checkpoint its result and delete its intermediate checkpoints."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = create_scratch_folder(df.sparkSession, "result")
        with scratch_scope():
            return _write(step(df, *args, **kwargs), path)

    return wrapper


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with configured(spark, _STEP_SPARK_CONF):
        df.write.mode("append").parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
