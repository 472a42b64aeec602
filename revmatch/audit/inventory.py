"""Expose the warehouse to ad hoc SQL, and catalog the queryable tables and columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from revmatch.audit.evidence import WAREHOUSE_TABLES, ReadOnlySql, unqualified_name
from revmatch.models.graph import Models
from revmatch.operators.joins import union_with_label
from revmatch.sources.scratch import create_scratch_folder


def create_warehouse_sql(spark: SparkSession, models: Models) -> ReadOnlySql:
    """Create a read-only SQL interface with raw tables in `raw`, and lookups and models in `main`."""
    return ReadOnlySql(
        spark, {name: models[unqualified_name(name)] for name in WAREHOUSE_TABLES}
    )


def warehouse_catalog(spark: SparkSession, models: Models) -> DataFrame:
    """List each queryable column with its data type, table row count and null count.

    Every table is read once, by its qualified name. Columns of empty tables are included.
    """
    sql = create_warehouse_sql(spark, models)
    profiles = {
        name: _profile_table(sql.plan(f"SELECT * FROM {name}"))
        for name in WAREHOUSE_TABLES
    }
    catalog = union_with_label("table_name", profiles)

    # Statements run in a separate session, so write the result and read it back in the caller's.
    path = create_scratch_folder(spark, "catalog")
    catalog.write.mode("append").parquet(path)
    return spark.read.schema(catalog.schema).parquet(path)


def _profile_table(df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
