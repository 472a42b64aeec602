"""End-to-end CLI tests, from JSON input files to console output."""

import json

import pytest

from revmatch.cli import main
from tests.support import (
    event_record,
    payment,
    payment_record,
    collect_sorted_rows,
    write_tables,
)


def terse_model(messages):
    """Return a stub chat model response that reports the message count."""
    return f"Memo after {len(messages)} messages"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, capsys.readouterr().out

    return run_command


def write_exports(export_dir, path_template, amount):
    exports = {
        "client_events": event_record("a1"),
        "server_logs": payment_record("tx_1", amount=amount, meta={"ext_id": "a1"}),
    }
    for feed, record in exports.items():
        path = export_dir / path_template.format(feed=feed)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps([record]))


def test_all_stages_run_from_two_json_files(run, tmp_path, store):
    write_exports(tmp_path, "{feed}.json", amount=10)
    assert run("ingest", tmp_path, store.root, "--strict")[0] == 0
    for command in ("build", "check", "report"):
        assert run(command, store.root)[0] == 0
    assert "confirmed no finding" in run("audit", store.root)[1]
    model_spec = "tests.test_cli:terse_model"
    assert run("memo", store.root, "--model", model_spec) == (
        0,
        "Memo after 2 messages\n",
    )

    statement = "SELECT funnel_stage FROM int_events_enriched"
    assert run("sql", store.root, statement) == (0, '[{"funnel_stage":"conversion"}]\n')
    assert run("sql", store.root, "DELETE FROM server_logs")[0] == 1


def test_sql_accepts_qualified_names_and_reports_truncation(
    spark, tmp_path, store, capsys
):
    write_exports(tmp_path, "{feed}.json", amount=10)
    main(["ingest", str(tmp_path), store.root], spark)
    statement = "SELECT user_id FROM raw.client_events UNION ALL SELECT user_id FROM main.dim_users"
    capsys.readouterr()
    assert main(["sql", store.root, statement, "--max-rows", "1"], spark) == 0
    captured = capsys.readouterr()
    assert captured.out == '[{"user_id":"u1"}]\n' and "further rows" in captured.err
    assert (
        main(["sql", store.root, statement, "--output", str(tmp_path / "out")], spark)
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    assert main(["tables", store.root], spark) == 0
    stdout = capsys.readouterr().out
    assert "raw.server_logs" in stdout and "only showing" not in stdout


def test_named_queries_accept_parameters(run, tmp_path):
    payments = [payment("tx_1", 10, user="ann"), payment("tx_2", 30, user="bob")]
    data_dir = write_tables(tmp_path, server_logs=payments)
    stdout = run("query", "lookup_transactions", data_dir, "--ids", "tx_2", "tx_3")[1]
    assert "tx_2" in stdout and "tx_1" not in stdout
    stdout = run("query", "user_ghost_revenue", data_dir, "--user", "ann")[1]
    assert "ann" in stdout and "bob" not in stdout
    assert "|0.25" in run("query", "explain_discrepancy", data_dir, "--gap", "10.25")[1]
    assert (
        run("query", "net_impact", data_dir, "--model-path", tmp_path / "model")[0] == 2
    )


def test_failed_checks_return_nonzero_exit_code(run, tmp_path, store):
    write_exports(tmp_path, "{feed}.json", amount=12)
    exit_code, stdout = run("refresh", tmp_path, store.root)
    assert exit_code == 1 and "FAIL" in stdout
    assert run("check", store.root)[0] == 1


def test_missing_input_is_reported_without_a_traceback(spark, store, capsys):
    assert main(["build", store.root], spark) == 2
    assert (
        capsys.readouterr().err
        == f"revmatch: {store.root} has no table client_events\n"
    )


def test_watch_ingests_only_new_files(run, tmp_path, store):
    for load_id, amount in ((1, 10), (2, 11)):
        write_exports(tmp_path / "in", f"{{feed}}/load_id={load_id}/1.json", amount)
        assert run("watch", tmp_path / "in", store.root)[0] == 0
        assert collect_sorted_rows(store.read("server_logs"), "amount", "load_id") == [
            (amount, load_id)
        ]


def test_named_query_writes_result_and_tables(
    run, spark, awkward_data, store, tmp_path
):
    options = "--output", tmp_path / "out", "--destination", store.root
    assert run("query", "build_marts", awkward_data, *options)[0] == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    assert store.read("fct_reconciliation").count() == 250


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "top_users\n    The ten users" in capsys.readouterr().out
