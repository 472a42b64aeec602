"""End-to-end audit tests. All LLM responses are synthetic."""

import json

import pytest

from revmatch.audit.auditors import ModelAuditor
from revmatch.audit.briefing import BRIEFING_DOCUMENT
from revmatch.audit.evidence import WAREHOUSE_TABLES
from revmatch.audit.replies import extract_json
from revmatch.plans import audits
from revmatch.sources.tables import small_table
from tests.support import intent, build_models, payment, collect_sorted_rows, table


@pytest.fixture(scope="module")
def models(spark):
    payments = [
        payment("tx_1", 100, "a1"),
        payment("tx_2", 196.5, "a2", "failed"),
        payment("tx_3", 300, user="u2"),
        payment("tx_4", 50),
    ]
    decisions = [
        (1, "MODEL", "joins", "Ledger first", ""),
        (2, "EXTRACT", "pages", "Paging", ""),
    ]
    decisions.append((3, None, None, "Untagged", ""))
    events = [intent("a1", 100), intent("a2", 196.5)]
    lazy_models = build_models(spark, events, payments, decision_log=decisions)
    return lazy_models.computed("fct_reconciliation", "fct_user_journey")


class ScriptedModel:
    def __init__(self, *replies):
        self.replies = iter(replies)
        self.prompts = []

    def __call__(self, messages):
        assert [message["role"] for message in messages[1:]] == (
            ["user", "assistant"] * len(self.prompts) + ["user"]
        )
        self.prompts.append(messages[-1]["content"])
        return next(self.replies)


def proposal_json(*findings):
    return json.dumps(
        [{"title": title, "verification_sql": sql} for title, sql in findings]
    )


def test_extracts_json_from_raw_text_prose_and_code_fences(spark):
    expected = {
        ' [{"id": 1}]\n': ("whole", '[{"id": 1}]'),
        '```json\n[1, "📉"]\n```': ("brackets", '[1, "📉"]'),
        'So: {"a": [1]} it is': ("brackets", "[1]"),
        'See [x]: {"a": 1}.': ("braces", '{"a": 1}'),
        "] nothing here [": ("none", None),
    }
    texts_df = small_table(spark, [(text,) for text in expected], "text string")
    actual = extract_json(texts_df, "text").collect()
    assert {row.text: (row.found_by, row.json_text) for row in actual} == expected


def test_publishes_single_briefing_with_decisions_filtered_by_tag(models, store):
    audits.publish_briefing(models, store, tags=["EXTRACT"])
    document = json.loads(store.snapshot().document(BRIEFING_DOCUMENT))
    assert document["revenue_summary"][0] == {
        "report_date": "2024-03-01",
        "reconciliation_status": "TOTAL",
        "tx_count": 4,
        "server_revenue": 646.5,
        "client_declared_revenue": 296.5,
        "revenue_delta": 350,
    }
    assert [row["tx_id"] for row in document["top_anomalies"]] == [
        "tx_3",
        "tx_2",
        "tx_4",
    ]
    assert [row["title"] for row in document["decisions"]] == ["Paging"]


def test_briefing_includes_all_decisions_without_tag_filter(models, store):
    assert audits.publish_briefing(models, store, tags=None).decisions.count() == 3


def test_llm_generates_memo_from_briefing(models, store):
    llm = ScriptedModel("Dear finance")
    assert audits.publish_memo(models, store, ModelAuditor(llm)) == "Dear finance"
    assert store.snapshot().document(audits.MEMO_DOCUMENT) == "Dear finance"
    (prompt,) = llm.prompts
    assert "tx_3" in prompt and "Ledger first" in prompt and "Paging" not in prompt


def test_memo_without_llm_reports_correct_amounts(models, store):
    memo = audits.publish_memo(models, store, None)
    assert all(
        text in memo for text in ("$450.00", "-$196.50", "$350.00", "$153.50", "tx_3")
    )


def test_memo_reports_price_drift_and_dangling_link_as_discrepancies(spark, store):
    payments = [payment("tx_1", 112.5, "a1"), payment("tx_2", 40, "gone")]
    memo = audits.publish_memo(
        build_models(spark, [intent("a1", 100)], payments), store, None
    )
    assert memo.split("\n\n") == [
        "From 2024-03-01 to 2024-03-01, client dashboards show $100.00 and the ledger settled "
        "$152.50, a difference of $52.50.",
        "Payments that differ from the declared price account for $12.50, most of all on "
        "2024-03-01 ($12.50).",
        "Payments whose link names no checkout account for $40.00, most of all on 2024-03-01 "
        "($40.00).",
    ]


def test_llm_receives_query_results_and_memo_includes_only_confirmed_findings(
    models, store
):
    llm = ScriptedModel(
        proposal_json(
            (
                "Early",
                "SELECT count(*) AS n FROM fct_reconciliation WHERE NOT server_after_client",
            ),
            (
                "Unlinked",
                "SELECT tx_id FROM stg_server_logs WHERE ext_id IS NULL ORDER BY 1",
            ),
            ("Hostile", "DROP TABLE fct_reconciliation"),
            *[(f"Filler {n}", "SELECT nothing") for n in range(4)],
        ),
        '{"status": "retracted"}',
        'Yes: {"status": "confirmed", "final_impact_usd": 350}',
        "I cannot say.",
        '{"status": "revised"}',
        None,
        "The memo",
    )
    audit = audits.run_live_audit(models, store, ModelAuditor(llm))

    assert audit.memo == store.snapshot().document(audits.MEMO_DOCUMENT) == "The memo"
    assert collect_sorted_rows(
        audit.findings, "id", "outcome", "status", "final_impact_usd"
    ) == [
        ("F1", "ok", "retracted", 0),
        ("F2", "ok", "confirmed", 350),
        ("F3", "refused", "unverified", 0),
        ("F4", "error", "revised", 0),
        ("F5", "error", "unverified", 0),
    ]
    assert '[{"n":0}]' in llm.prompts[1] and "tx_4" in llm.prompts[2]
    assert "Unlinked" in llm.prompts[-1]
    assert not any(title in llm.prompts[-1] for title in ("Early", "Hostile", "Filler"))


def test_unparseable_proposal_ends_audit(models, store):
    audit = audits.run_live_audit(
        models, store, ModelAuditor(ScriptedModel("No JSON today."))
    )
    assert audit.memo == "No JSON today." and audit.findings.isEmpty()


def test_generates_memo_when_no_findings_are_confirmed(models, store):
    llm = ScriptedModel(
        proposal_json(("Hunch", "SELECT 1")), '{"status": "retracted"}', "All is well"
    )
    assert audits.run_live_audit(models, store, ModelAuditor(llm)).memo == "All is well"


def test_audit_without_llm_includes_all_detected_findings_in_memo(models, store):
    audit = audits.run_live_audit(models, store, None)
    assert collect_sorted_rows(
        audit.findings, "category", "status", "final_impact_usd"
    ) == [
        ("attribution_gap", "confirmed", 350),
        ("causality_violation", "retracted", 0),
        ("overcount", "confirmed", 196.5),
        ("semantic_drift", "confirmed", 300),
        ("undercount", "confirmed", 153.5),
    ]
    assert "without a purchase intent. Cases: 1. Impact: $300.00." in audit.memo


def test_llm_can_query_all_warehouse_tables_and_audit_is_replayable(models, store):
    statement = "SELECT count(*) AS n FROM raw.client_events JOIN main.dim_users USING (user_id)"
    llm = ScriptedModel(
        proposal_json(("Raw", statement)), '{"status": "confirmed"}', "The memo"
    )
    audit = audits.run_live_audit(models, store, ModelAuditor(llm))
    assert "raw.server_logs(tx_id" in llm.prompts[0] and '[{"n":2}]' in llm.prompts[1]
    replayed_df = audits.replay_audits(
        store.read("audit_replies"), models, store, WAREHOUSE_TABLES
    )
    assert collect_sorted_rows(replayed_df) == collect_sorted_rows(audit.findings)


def test_runs_without_findings_retain_initial_reply(spark, models, store):
    replies = [
        (1, 1, proposal_json(("Hunch", ""))),
        (2, 1, "Sorry."),
        (2, 1, "Sorry."),
        (3, 1, "[]"),
    ]
    findings_df = audits.replay_audits(
        table(spark, "audit_replies", replies), models, store
    )
    assert collect_sorted_rows(findings_df, "run_id", "status", "in_memo") == [
        (1, "unverified", False)
    ]
    assert collect_sorted_rows(store.read(audits.RUNS_WITHOUT_FINDINGS)) == [
        (2, 1, "Sorry."),
        (3, 1, "[]"),
    ]
