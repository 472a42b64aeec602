"""Parse findings and verdicts from a model's free-text replies.

In a run, turn 1 proposes findings as a JSON array and turn n + 1 is the verdict on the nth. Models
may embed JSON in text, emit malformed JSON or use the wrong field types. Such errors must affect
only the field or reply in which they occur.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    grouping,
    instr,
    length,
    lit,
    nvl2,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from revmatch.audit.terms import CONFIRMED, MAX_FINDINGS, UNTITLED, UNVERIFIED
from revmatch.functions import json_text
from revmatch.functions.money import total
from revmatch.sources.tables import small_table

# Number of characters of an unparseable verdict to keep as its explanation.
EXPLANATION_LENGTH = 300

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Keep one reply per run and turn."""
    return replies.dropDuplicates(["run_id", "turn"])


def extract_json(df: DataFrame, column: str) -> DataFrame:
    """Extract JSON from a text column, adding `found_by`, `json_type` and `json_text`.

    Uses the first candidate that is strict JSON: the whole trimmed text, the span from the first
    `[` to the last `]`, or the span from the first `{` to the last `}`. As a result, an object
    embedded in text can yield its nested array instead.
    """
    text = col(column)
    candidates = {
        "whole": btrim(text, lit(_WHITE_SPACE)),
        "brackets": _widest_span(text, "[", "]"),
        "braces": _widest_span(text, "{", "}"),
    }
    # Each candidate is parsed only for rows where no earlier candidate was valid JSON.
    result = df.withColumns(
        {"found_by": lit("none"), "json_text": lit(None).cast("string")}
    )
    json = col("json_text")
    for name, candidate in candidates.items():
        attempt = when(json.isNull(), json_text.if_json(candidate))
        result = result.withColumn(
            "_attempt", json_text.prevent_filter_pushdown(attempt)
        ).withColumns(
            {
                "found_by": nvl2("_attempt", lit(name), "found_by"),
                "json_text": coalesce(json, "_attempt"),
            }
        )
    json_type = (
        when(json.startswith("["), "array")
        .when(json.startswith("{"), "object")
        .when(json.isNotNull(), "scalar")
    )
    return result.select(*df.columns, "found_by", json_type.alias("json_type"), json)


def parse_findings(replies: DataFrame) -> DataFrame:
    """Parse each run's first reply into one row per finding, treating mistyped fields as missing."""
    first_replies = extract_json(
        deduplicate_replies(replies.filter(col("turn") == 1)), "reply"
    )
    array = when(
        col("json_type") == "array", json_text.array_elements(col("json_text"))
    )
    elements = first_replies.select(
        "run_id", posexplode(array).alias("index", "json_text")
    )
    string_fields = [
        "id",
        "title",
        "finding",
        "category",
        "confidence",
        "verification_sql",
    ]
    finding_no = col("index") + 1
    return _with_json_fields(elements, string_fields, "estimated_impact_usd").select(
        "run_id",
        finding_no.alias("finding_no"),
        coalesce("id", concat(lit("F"), finding_no)).alias("id"),
        coalesce("title", lit(UNTITLED)).alias("title"),
        "finding",
        "category",
        coalesce("estimated_impact_usd", lit(0.0)).alias("estimated_impact_usd"),
        "confidence",
        coalesce("verification_sql", lit("")).alias("verification_sql"),
    )


def select_findings_to_verify(
    replies: DataFrame, max_findings: int = MAX_FINDINGS
) -> DataFrame:
    """Select the first `max_findings` findings of each run for verification."""
    return parse_findings(replies).filter(col("finding_no") <= max_findings)


def merge_verdicts(
    findings: DataFrame, replies: DataFrame, max_findings: int = MAX_FINDINGS
) -> DataFrame:
    """Add each finding's `status`, `explanation` and `final_impact_usd` from its verdict.

    A verdict is joined to its finding by turn, regardless of the id it contains. It may also
    override the finding's id, title and category. A missing or invalid status defaults to
    `unverified`, and a missing or invalid impact falls back to the estimate.
    """
    verdict_replies = deduplicate_replies(
        replies.filter(col("turn").between(2, max_findings + 1))
    )
    override_fields = ["id", "title", "category"]
    parsed = _with_json_fields(
        extract_json(verdict_replies, "reply"),
        [*override_fields, "status", "explanation"],
        "final_impact_usd",
    )
    is_malformed = ~json_text.is_object(col("json_text"))
    reply_prefix = substring("reply", 1, EXPLANATION_LENGTH)
    verdicts = parsed.select(
        "run_id",
        (col("turn") - 1).alias("finding_no"),
        *[col(name).alias(f"new_{name}") for name in override_fields],
        "status",
        when(is_malformed, reply_prefix)
        .otherwise(col("explanation"))
        .alias("explanation"),
        "final_impact_usd",
    )
    return (
        findings.join(verdicts, ["run_id", "finding_no"], "left")
        .withColumns({name: coalesce(f"new_{name}", name) for name in override_fields})
        .withColumn("status", coalesce("status", lit(UNVERIFIED)))
        .withColumn(
            "final_impact_usd", coalesce("final_impact_usd", "estimated_impact_usd")
        )
        .drop(*[f"new_{name}" for name in override_fields])
    )


def in_memo() -> Column:
    """Check whether a finding belongs in the memo: only confirmed ones do, not revised ones."""
    return col("status") == CONFIRMED


def confirmed_findings(verified: DataFrame) -> DataFrame:
    """Return the counts and titles of the findings included in and excluded from each run's memo."""

    def concat_titles(condition: Column) -> Column:
        # A run has only a few verified findings, so the collected list stays small.
        ordered = sort_array(
            collect_list(when(condition, struct("finding_no", "title")))
        )
        return when(size(ordered) > 0, array_join(ordered["title"], ", ")).otherwise(
            "none"
        )

    return verified.groupBy("run_id").agg(
        count_if(in_memo()).alias("confirmed_count"),
        concat_titles(in_memo()).alias("confirmed_titles"),
        count_if(~in_memo()).alias("other_count"),
        concat_titles(~in_memo()).alias("other_titles"),
    )


def findings_summary(verified: DataFrame) -> DataFrame:
    """Count findings and runs per status, plus a total row that is present even for empty input."""
    is_total = grouping("status").cast("boolean").alias("is_total")
    counts = verified.rollup("status").agg(
        is_total, count("*").alias("findings"), count_distinct("run_id").alias("runs")
    )
    total_row = small_table(verified.sparkSession, [(True,)], "is_total boolean")
    return (
        counts.unionByName(total_row, allowMissingColumns=True)
        .groupBy("is_total", "status")
        .agg(total("findings").alias("findings"), total("runs").alias("runs"))
    )


def _widest_span(text: Column, open_char: str, close_char: str) -> Column:
    start = instr(text, open_char)
    end = length(text) - length(substring_index(text, close_char, -1))
    return when((start > 0) & (end > start), substring(text, start, end - start + 1))


def _with_json_fields(
    df: DataFrame, string_fields: Sequence[str], numeric_field: str
) -> DataFrame:
    """Add the given fields of the `json_text` object as columns, with null on a type mismatch."""
    schema = ", ".join(f"{name} variant" for name in [*string_fields, numeric_field])
    parsed = json_text.prevent_filter_pushdown(
        json_text.parse_json_object(col("json_text"), schema)
    )
    fields = col("_fields")
    return (
        df.withColumn("_fields", parsed)
        .withColumns(
            {name: json_text.string_value(fields[name]) for name in string_fields}
        )
        .withColumn(numeric_field, json_text.number_value(fields[numeric_field]))
        .drop("_fields")
    )
