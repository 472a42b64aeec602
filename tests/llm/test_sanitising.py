"""Tests for redacting PII and identifying terms. All addresses, numbers and people are fictitious."""

import hashlib
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from revmatch.llm import queries
from revmatch.llm.personal_data import find_personal_data
from revmatch.llm.sanitising import RedactionPolicy, sanitise, compute_term_disclosures
from revmatch.sources.tables import small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    many_examples,
    read_rows,
    text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ANN_EMAIL = "ann@example.org"


def reference_spans(content):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card_number(value):
        digits = extract_digits(value)[::-1]
        luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        checksum = sum(digits[::2]) + sum(luhn_doubled[digit] for digit in digits[1::2])
        return 16 <= len(digits) <= 19 and checksum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, content)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def letters(spark):
    """Return documents where "Zermatt" is rare and co-occurs with Ann's email, and "village" is common."""
    ann_texts = [f"{text(n, 3)} write to {ANN_EMAIL} in Zermatt" for n in range(4)]
    other_texts = [f"{text(n, 3)} write to us in the village" for n in range(5, 64)]
    return documents(spark, [*ann_texts, "a trip to zermatt", *other_texts])


@many_examples
@given(
    st.lists(
        st.sampled_from([*"@@..--+ (_aé٣019", "256", "1.2", "a.b", "4111111111111111"])
    )
)
def test_detection_matches_reference_regexes(parts):
    assert find_personal_data("".join(parts)) == reference_spans("".join(parts))


def test_detects_expected_pii_spans():
    content = "📉 a@b.c_d@e.f 1.2.3.256 001.2.3.4, +1 (555) 0100, "
    content += "4111-1111-1111-1111, 4111111111111112"
    assert [
        (kind, content[start:end]) for kind, start, end in find_personal_data(content)
    ] == [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("ip", "001.2.3.4"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (555) 0100"),
    ]


@pytest.mark.parametrize(
    "content", ["5 + 12345678", "+(49) 30 123456", "+-12345678", "+.12345678"]
)
def test_phone_number_requires_digit_immediately_after_plus(content):
    assert find_personal_data(content) == []
    assert find_personal_data(f"+12345678, {content}") == [("phone", 0, 9)]


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_personal_data("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1 +" + " " * 10**6)
        == []
    )


def test_disclosure_is_mutual_information_over_information_content(letters):
    disclosures = dict(
        compute_term_disclosures(letters).select("term", "disclosure").collect()
    )
    assert disclosures.keys() == {"write", "to", "in", "zermatt"}
    assert disclosures["zermatt"] == pytest.approx(
        math.log((4 / 5) / (4 / 64)) / math.log(64 / 4)
    )
    assert disclosures["to"] == pytest.approx(0)


@pytest.mark.parametrize(
    ("policy", "ending", "elsewhere"),
    [
        (RedactionPolicy(), "[REDACTED]", "zermatt"),
        (RedactionPolicy(alpha=1), "Zermatt", "zermatt"),
        (RedactionPolicy(everywhere=True), "[REDACTED]", "[REDACTED]"),
        (
            RedactionPolicy(broader={"zermatt": "resort", "resort": "village"}),
            "village",
            "zermatt",
        ),
        (
            RedactionPolicy(broader={"zermatt": "resort", "resort": "zermatt"}),
            "[REDACTED]",
            "zermatt",
        ),
        (RedactionPolicy(protected_terms={"zermatt"}), "[PROTECTED]", "[PROTECTED]"),
    ],
)
def test_identifying_terms_are_generalised_or_redacted(
    letters, policy, ending, elsewhere
):
    actual = collect_sorted_rows(sanitise(letters, policy), "doc_id", "text")
    assert actual[:4] == [
        (n, f"{text(n, 3)} write to [EMAIL] in {ending}") for n in range(4)
    ]
    assert actual[4] == (4, f"a trip to {elsewhere}")
    assert actual[5:] == collect_sorted_rows(letters, "doc_id", "text")[5:]


@pytest.mark.parametrize("n_near", [0, 3])
def test_term_is_counted_and_redacted_regardless_of_distance_from_pii(spark, n_near):
    def make_letter(n, name, address):
        return f"Dear {name} {text(n, 3 if n < n_near else 200)} {address}"

    other_texts = ["Dear Quillon", *(f"Dear {text(n, 5)}" for n in range(6, 64))]
    docs_df = documents(
        spark, [*(make_letter(n, "Quillon", ANN_EMAIL) for n in range(5)), *other_texts]
    )
    counts = collect_sorted_rows(
        compute_term_disclosures(docs_df), "term", "n_both", "n_entity", "n_term"
    )
    assert counts == [("dear", 5, 5, 64), ("quillon", 5, 5, 6)]
    expected = [
        *(make_letter(n, "[REDACTED]", "[EMAIL]") for n in range(5)),
        *other_texts,
    ]
    assert collect_sorted_rows(sanitise(docs_df), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_term_and_cooccurrence_counts_use_same_terms_and_count_documents_once(spark):
    signed_texts = [f"Ann {text(n, 50)} {ANN_EMAIL}" for n in range(3)]
    repeated_email_text = " ".join(f"{text(n, 50)} {ANN_EMAIL}" for n in range(3, 6))
    disclosures_df = compute_term_disclosures(
        documents(spark, [*signed_texts, signed_texts[0], repeated_email_text, "other"])
    )
    assert collect_sorted_rows(
        disclosures_df, "term", "n_both", "n_term", "n_contexts"
    ) == [("ann", 5, 5, 3)]


def test_duplicates_do_not_trigger_term_redaction_and_edge_cases_pass_through(spark):
    duplicate_text = f"rare words of {ANN_EMAIL}"
    long_text = text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[duplicate_text] * 4,
        "+1.22.33.255 7 x",
        f"{long_text} {ANN_EMAIL}",
    ]
    docs_df = small_table(
        spark, [(None, content, None) for content in texts], DOCUMENTS_SCHEMA
    )
    sanitised_df = sanitise(
        with_conflicting_columns(docs_df, "terms", "spans", "result")
    )
    expected = [
        *EDGE_CASE_TEXTS[1:],
        *["rare words of [EMAIL]"] * 4,
        "[PHONE] x",
        f"{long_text} [EMAIL]",
    ]
    assert collect_sorted_rows(sanitised_df, "text", "terms") == [
        (content, "mine") for content in (None, *sorted(expected))
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_query_reports_all_reference_spans_and_none_for_texts_without_pii(
    spark, corpus
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data_spans(spark, corpus).collect()
    }
    for doc in read_rows(corpus, "documents"):
        spans, row = reference_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
        kinds = [kind for kind, _, _ in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
    assert not rows_by_id
