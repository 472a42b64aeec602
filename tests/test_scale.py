"""Scalability tests for physical plan properties that small result sets cannot reveal."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lag, lit, pmod, when

from revmatch import plain_sql
from revmatch.analysis import channels, cohorts, drilldown, lost_links, users
from revmatch.catalog import discover_queries
from revmatch.models.graph import Models
from revmatch.operators.joins import having_key
from revmatch.operators.timeline import sum_by_previous_value
from revmatch.sources.lookups import default_lookup
from tests.support import assert_equals_sql

QUERIES = discover_queries()
ROWS = 120_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Feeds where one hot value per ID, user, product, source, amount and link covers ~1/3 of rows."""

    def skewed_column(prefix, salt, cardinality=ROWS):
        suffix = when(
            pmod(F.hash("id", lit(salt)), lit(3)) > 0, col("id") % cardinality
        )
        return concat(lit(prefix), coalesce(suffix, lit(0)))

    base_df = spark.range(ROWS, numPartitions=24)
    timestamp = expr("TIMESTAMP_NTZ '2025-03-01 00:00:00' + id * INTERVAL 5 SECONDS")
    events = base_df.select(
        skewed_column("a", 1).alias("event_id"),
        timestamp.alias("event_timestamp"),
        skewed_column("u", 2, 9001).alias("user_id"),
        when(col("id") % 2 == 0, "purchase_intent")
        .otherwise("page_view")
        .alias("event_name"),
        lit("/").alias("url"),
        when(col("id") % 3 == 0, "google").otherwise("email").alias("traffic_source"),
        skewed_column("p_", 3, 5003).alias("product_id"),
        skewed_column("", 4, 101).cast("double").alias("intent_value"),
        col("id").alias("load_id"),
    )
    payments = base_df.select(
        skewed_column("tx_", 5).alias("tx_id"),
        timestamp.alias("tx_timestamp"),
        skewed_column("u", 6, 9001).alias("user_id"),
        lit("completed").alias("status"),
        skewed_column("", 7, 101).cast("double").alias("amount"),
        when(col("id") % 5 > 0, skewed_column("a", 8)).alias("ext_id"),
        col("id").alias("load_id"),
    )
    sources = default_lookup(spark, "dim_traffic_sources")
    tables = {
        "client_events": events,
        "server_logs": payments,
        "dim_traffic_sources": sources,
    }
    return Models(tables)


def add_skewed_user_burst(models, seconds):
    """Assign a third of both feeds to one user within `seconds`, with one amount and null `ext_id`."""
    in_burst = col("load_id") % 3 == 0
    start = "TIMESTAMP_NTZ '2025-03-01 00:00:00'"
    timestamp = expr(f"{start} + load_id * INTERVAL {seconds} SECONDS / {ROWS}")

    def override_burst_rows(df, key, **overrides):
        overrides = {
            name: when(in_burst, overrides[name]).otherwise(df[name])
            for name in overrides
        }
        return df.withColumns({**overrides, key: concat(key, lit("-"), "load_id")})

    events = models["client_events"]
    payments = models["server_logs"]
    return Models(
        {
            "client_events": override_burst_rows(
                events,
                "event_id",
                user_id="bot",
                event_timestamp=timestamp,
                intent_value=7.0,
            ),
            "server_logs": override_burst_rows(
                payments,
                "tx_id",
                user_id="bot",
                tx_timestamp=timestamp,
                amount=7.0,
                ext_id=None,
            ),
            "dim_traffic_sources": models["dim_traffic_sources"],
        }
    )


SKEW_RESISTANT_QUERIES = {
    "reconciliation": lambda m: m.fct_reconciliation,
    "journey": lambda m: m.fct_user_journey,
    "users": lambda m: m.dim_users,
    "products": lambda m: m.dim_products,
    "sessions": lambda m: users.session_funnel(m.stg_client_events, m.stg_server_logs),
    "runs": lambda m: lost_links.find_attribution_runs(m.classified_payments),
    "recovery": lambda m: lost_links.recover_lost_links(
        m.intents, m.classified_payments
    ),
    "transitions": lambda m: channels.count_channel_transitions(
        m.events_with_channel, m.classified_payments
    ),
    "last touch": lambda m: channels.channel_revenue(
        m.stg_client_events, m.classified_payments, m["dim_traffic_sources"]
    ),
    "drilldown": lambda m: drilldown.gap_drilldown(m.intents, m.classified_payments),
    "cohorts": lambda m: cohorts.compute_cohort_lifetime_value(
        m.stg_client_events, m.stg_server_logs
    ),
    "key filter": lambda m: having_key(
        m["client_events"], "user_id", m["server_logs"].select("user_id")
    ),
}


@pytest.mark.parametrize("name", SKEW_RESISTANT_QUERIES)
def test_hot_keys_do_not_cause_task_skew(heaviest_task, skewed, name):
    assert 0 < heaviest_task(lambda: SKEW_RESISTANT_QUERIES[name](skewed)) < ROWS / 10


@pytest.mark.parametrize("seconds", [0, 120])
@pytest.mark.parametrize(
    "name", ["sessions", "recovery", "transitions", "last touch", "drilldown"]
)
def test_user_bursts_do_not_cause_task_skew(heaviest_task, skewed, name, seconds):
    assert (
        0
        < heaviest_task(
            lambda: SKEW_RESISTANT_QUERIES[name](add_skewed_user_burst(skewed, seconds))
        )
        < ROWS / 10
    )


def test_naive_join_and_window_cause_task_skew(heaviest_task, skewed):
    payments = skewed.stg_server_logs
    joined_df = payments.join(skewed.intents, col("ext_id") == col("event_id"), "left")
    user_window = Window.partitionBy("user_id").orderBy("tx_timestamp")
    assert heaviest_task(lambda: joined_df.select("tx_id", "intent_value")) > ROWS / 10
    assert (
        heaviest_task(lambda: payments.select(lag("tx_id").over(user_window)))
        > ROWS / 10
    )


def test_sum_by_previous_value_memory_does_not_grow_with_key_cardinality(
    spark, work_of, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})

    def measure_peak_memory(num_keys):
        df = spark.range(1_000_000).selectExpr(
            f"id % {num_keys} AS key", "id", "'x' AS v", "1 AS n"
        )
        metrics = work_of(
            sum_by_previous_value(df, ["key"], "id", "n", "v", ["n"]).collect
        )
        return max(task["Peak Execution Memory"] for task in metrics.tasks)

    assert (
        0
        < measure_peak_memory(num_keys=1_000_000)
        < 1.1 * measure_peak_memory(num_keys=1000)
    )


@pytest.mark.parametrize(
    "name",
    ["missing_keys", "ingest_feeds", "top_anomalies", "incremental_mart_refresh"],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_data, configure, monkeypatch, name
):
    monkeypatch.setattr("revmatch.operators.joins.MAX_BROADCAST_KEYS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_equals_sql(
        QUERIES[name](spark, awkward_data), awkward_data, plain_sql.statement(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "fct_reconciliation",
        "fct_user_journey",
        "dim_users",
        "dim_products",
        "session_funnel",
    ],
)
def test_marts_avoid_expensive_operators_and_scan_events_once_with_url_pruned(
    spark, shop_data, name
):
    plan = get_executed_plan(QUERIES[name](spark, shop_data))
    if name == "session_funnel":
        models = Models.from_folder(spark, shop_data)
        plan += get_executed_plan(
            users.preaggregate_by_slot(models.stg_client_events, models.stg_server_logs)
        )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    (scanned_columns,) = re.findall(r"FileScan parquet \[(event_id[^]]*)\]", plan)
    assert "url" not in scanned_columns


def test_filters_do_not_duplicate_json_parsing(spark, shop_data):
    records = QUERIES["read_client_events"](spark, shop_data)
    filtered_df = records.where(
        "event_name = 'page_view' AND intent_value > 0 AND url IS NOT NULL"
    )
    assert get_executed_plan(filtered_df).count("from_json") == get_executed_plan(
        records
    ).count("from_json")


def test_date_filter_prunes_fact_partitions(spark, awkward_data, store):
    QUERIES["build_marts"](spark, awkward_data, store.root)
    single_day_df = store.read("fct_reconciliation").where(
        "report_date = DATE '2025-03-09'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*report_date", get_executed_plan(single_day_df)
    )
