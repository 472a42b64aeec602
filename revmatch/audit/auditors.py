"""Prompts and conversation state for auditing with a caller-supplied language model."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Row

from revmatch.audit import terms
from revmatch.audit.findings import CATEGORIES

# Takes the chat history, as messages with `role` and `content`, and returns the reply.
ChatModel = Callable[[list[dict[str, str]]], str]

_SYSTEM_PROMPT = """\
You audit a web shop's revenue. Its browser events record what shoppers meant to buy, and its \
payment ledger records what they paid; the ledger is authoritative. Each payment has a class: \
confirmed_revenue (completed, linked to an event), intent_but_failed (failed, linked), \
unattributed_server_tx (completed, no link) or failed_unattributed (failed, no link). In the \
summary, server_revenue includes failed amounts. The briefing's decisions describe intended \
behaviour, which is not a fault."""

_REVIEW_PROMPT = """\
{briefing}

Write a short memo for the finance lead on why the two systems disagree. Give each cause with its \
dollar impact and its dates."""

_PROPOSE_PROMPT = """\
{briefing}

You can query these tables with Spark SQL:
{tables}

List at most {limit} suspected problems as a JSON array of objects. Give each id, title, finding, \
category (one of {categories}), estimated_impact_usd (a number), confidence (high, medium or low) \
and verification_sql, a single statement starting with SELECT that would prove or disprove it."""

_VERIFY_PROMPT = """\
The query for {id} ({title}) ended with outcome {outcome}:
{result}

Answer with one JSON object of id, status (confirmed, revised or retracted), explanation and \
final_impact_usd."""

_CONCLUDE_PROMPT = """\
These findings held up:
{confirmed}

Write a short memo for the finance lead that rests on them alone."""


class ModelAuditor:
    """Holds the chat history for one audit. Its responses are recorded and parsed like any other."""

    def __init__(self, model: ChatModel):
        self._model = model
        self._messages = [{"role": "system", "content": _SYSTEM_PROMPT}]

    def review(self, briefing: str) -> str:
        """Generate a memo directly from the briefing."""
        return self._ask(_REVIEW_PROMPT.format(briefing=briefing))

    def propose(self, briefing: str, table_descriptions: str) -> str:
        """Propose findings as a JSON array. `table_descriptions` lists what their SQL may query."""
        constraints = {"limit": terms.MAX_FINDINGS, "categories": ", ".join(CATEGORIES)}
        return self._ask(
            _PROPOSE_PROMPT.format(
                briefing=briefing, tables=table_descriptions, **constraints
            )
        )

    def judge(self, finding: Row) -> str:
        """Return a JSON verdict on a finding. The row must include its evidence columns."""
        result = finding.sample_rows or finding.error_message
        return self._ask(_VERIFY_PROMPT.format(result=result, **finding.asDict()))

    def conclude(self, confirmed_findings: Sequence[Row]) -> str:
        """Generate a memo covering only the confirmed findings."""
        fields = ("title", "finding", "category", "explanation", "final_impact_usd")
        findings = [
            {name: finding[name] for name in fields} for finding in confirmed_findings
        ]
        return self._ask(
            _CONCLUDE_PROMPT.format(confirmed=json.dumps(findings, ensure_ascii=False))
        )

    def _ask(self, prompt: str) -> str:
        self._messages.append({"role": "user", "content": prompt})
        reply = self._model(list(self._messages)) or ""
        self._messages.append({"role": "assistant", "content": reply})
        return reply


def create_auditor(model: ChatModel | None) -> ModelAuditor | None:
    """Create an auditor for a single audit, or return None if no model is given."""
    return ModelAuditor(model) if model else None
