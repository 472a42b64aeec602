"""Write the run report's datasets and render them as an HTML page."""

from collections.abc import Iterable
from functools import partial
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from revmatch.analysis.overview import build_revenue_report, build_run_overview
from revmatch.analysis.rankings import top_anomalies
from revmatch.models.graph import Models
from revmatch.plans.audits import MEMO_DOCUMENT
from revmatch.quality.scorecard import PASS
from revmatch.session import run_concurrently
from revmatch.sources.store import TableStore, Transaction

ANOMALIES_IN_REPORT = 15
REPORT_PAGE = "report.html"

_PAGE_HEAD = """\
<!DOCTYPE html>
<meta charset="utf-8">
<title>Revenue reconciliation</title>
<style>
body { font: 14px sans-serif; margin: 2em }
table { border-collapse: collapse }
th, td { border-bottom: 1px solid #ccc; padding: 3px 12px; text-align: left }
pre { font: inherit; white-space: pre-wrap }
</style>
<h1>Revenue reconciliation</h1>"""


def publish_report(
    models: Models,
    scorecard: DataFrame,
    store: TableStore,
    last_load: DataFrame | None = None,
) -> DataFrame:
    """Write the `report_*` datasets to the store and return the report overview."""
    # The summary has only a few rows per day; writing a single file preserves their order.
    summary = build_revenue_report(models.fct_revenue_summary).coalesce(1)
    with store.transaction() as transaction:
        writes = [
            partial(_write_figures, transaction, models),
            partial(_write_checks, transaction, scorecard),
            partial(transaction.replace, "report_revenue_summary", summary),
        ]
        if last_load is not None:
            writes.append(partial(transaction.replace, "report_last_load", last_load))
        run_concurrently(store.spark, writes)
    return transaction.read("report_overview")


def publish_report_page(store: TableStore) -> str:
    """Render the stored datasets, and the latest memo if any, as one HTML page; return its path."""
    with store.transaction() as transaction:
        read = transaction.read
        sections = {
            "Result of the checks": read("report_verdict"),
            "Headline figures": read("report_overview").orderBy(
                desc("section"), "label"
            ),
            "Daily revenue": build_revenue_report(read("report_revenue_summary")),
            "Largest anomalies": read("report_anomalies").orderBy(
                desc("server_amount"), "tx_id"
            ),
            "Checks": read("report_checks").orderBy(
                "status", "model", "column_name", "check_name"
            ),
        }
        if "report_last_load" in transaction:
            sections["Load of the latest reported refresh"] = read("report_last_load")
        html_parts = [
            f"<h2>{title}</h2>\n{_html_table(df)}" for title, df in sections.items()
        ]
        if MEMO_DOCUMENT in transaction:
            memo = escape(transaction.document(MEMO_DOCUMENT))
            html_parts.append(f"<h2>Latest audit memo</h2>\n<pre>{memo}</pre>")
        transaction.put_document(REPORT_PAGE, "\n".join([_PAGE_HEAD, *html_parts]))
    return transaction.document_path(REPORT_PAGE)


def _write_figures(transaction: Transaction, models: Models) -> None:
    largest_anomalies = top_anomalies(models.fct_reconciliation, ANOMALIES_IN_REPORT)
    anomalies = transaction.replace("report_anomalies", largest_anomalies)
    transaction.replace("report_overview", build_run_overview(models, anomalies))


def _write_checks(transaction: Transaction, scorecard: DataFrame) -> None:
    checks = transaction.replace("report_checks", scorecard)
    n_failed = count_if(col("status") != PASS)
    check_summary = checks.agg(
        count("*").alias("checks"),
        n_failed.alias("failed"),
        (n_failed == 0).alias("all_passed"),
    )
    transaction.replace("report_verdict", check_summary)


def _html_table(df: DataFrame) -> str:
    """Render a DataFrame as an HTML table.

    Report datasets have only a few rows per day or label, so they are safe to collect. Labels come
    from the feeds, so every cell is escaped.
    """

    def render_row(cells: Iterable, tag: str) -> str:
        escaped_cells = ("" if cell is None else escape(str(cell)) for cell in cells)
        return (
            "<tr>"
            + "".join(f"<{tag}>{text}</{tag}>" for text in escaped_cells)
            + "</tr>"
        )

    html_rows = [
        render_row(df.columns, "th"),
        *(render_row(row, "td") for row in df.collect()),
    ]
    return "\n".join(["<table>", *html_rows, "</table>"])
