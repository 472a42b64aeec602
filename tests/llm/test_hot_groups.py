"""Data skew tests: a hot alias, host, line or source (a third of all rows) must span multiple tasks."""

from pyspark.sql.functions import col

from revmatch.llm.mixing import plan_mix
from revmatch.llm.quality_rules import remove_frequent_lines
from revmatch.llm.url_filter import RULES_SCHEMA, apply_url_rules
from revmatch.sources.scratch import materialize
from revmatch.sources.tables import small_table
from tests.support import collect_sorted_rows

ROW_COUNT = 90_000


def assert_no_task_skew(work_of, build_df):
    """Materialize and return a DataFrame, asserting each task reads under half the hot key's rows."""
    results = []
    metrics = work_of(lambda: results.append(materialize(build_df())))
    assert 0 < max(metrics.rows_shuffled_by_task) < ROW_COUNT / 6
    return results[0]


def generate_rows(spark, *columns):
    return spark.range(ROW_COUNT, numPartitions=24).selectExpr(*columns)


def corpus_with_hot_source(spark):
    unique_word_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    return generate_rows(
        spark,
        "id AS doc_id",
        f"concat({unique_word_expr}, if(id % 3 = 0, '\\nAccept cookies', '')) AS text",
        "if(id % 3 = 0, 'hot', concat('other', id % 100)) AS source",
    )


def test_block_rule_propagates_to_all_aliases_without_skew(
    spark, work_of, as_if_large, configure
):
    # A join converted to a broadcast join reads whole input splits, so scale those down too.
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    pages_df = generate_rows(
        spark,
        "id AS page_id",
        "concat('http://', if(id % 3 = 0, 'hot', string(id % 1000)), '.net/', id) AS url",
        "if(id % 3 = 0, '<link rel=canonical href=\"http://spam.com/\">', '') AS html",
    )
    rules_df = small_table(spark, [("spam.com", "/", "block")], RULES_SCHEMA)
    verdicts_df = assert_no_task_skew(
        work_of, lambda: apply_url_rules(pages_df, rules_df)
    )
    counts_df = verdicts_df.groupBy(col("page_id") % 3 == 0, "verdict").count()
    assert collect_sorted_rows(counts_df) == [
        (False, "allow", ROW_COUNT * 2 / 3),
        (True, "block", ROW_COUNT / 3),
    ]


def test_removes_frequent_line_from_hot_host_without_skew(spark, work_of, as_if_large):
    cleaned_df = assert_no_task_skew(
        work_of, lambda: remove_frequent_lines(corpus_with_hot_source(spark))
    )
    counts_df = cleaned_df.groupBy(col("source") == "hot", "n_words_removed").count()
    assert collect_sorted_rows(counts_df) == [
        (False, 0, ROW_COUNT * 2 / 3),
        (True, 2, ROW_COUNT / 3),
    ]


def test_caps_hot_source_at_budget_without_skew(spark, work_of, as_if_large):
    weights_df = small_table(spark, [("hot", 1.0)], "source string, weight double")
    plan_df = assert_no_task_skew(
        work_of, lambda: plan_mix(corpus_with_hot_source(spark), weights_df)
    )
    totals_df = plan_df.filter("taken > 0").groupBy("source").sum("taken")
    assert collect_sorted_rows(totals_df) == [("hot", ROW_COUNT * 5 / 3)]
