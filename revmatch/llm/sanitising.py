"""Redact protected entities from text, along with terms that could disclose them.

The risk criterion follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction
and sanitization" (2016). An entity c has information content IC(c) = -log p(c), of which a term t
discloses PMI(c; t) = log(p(c | t) / p(c)). A term is risky if its PMI is at least IC(c) / alpha.
Probabilities are estimated from document frequencies over the whole corpus.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    try_divide,
    udf,
    xxhash64,
    zip_with,
)

from revmatch.llm.batches import slice_batches, map_texts
from revmatch.llm.frames import (
    AliasedFrame,
    null_safe_join,
    join_to_texts,
    stored,
    stores_result,
)
from revmatch.llm.personal_data import Span, extract_digits, find_personal_data

_TERM_PATTERN = re.compile(r"\w+")
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, replacement string>>"
_MENTIONS_SCHEMA = (
    "array<struct<entity string, contexts array<binary>, near array<array<string>>>>"
)
_ROW_KEY = ["doc_id", "text_hash"]

# A task flushes its partial counts once it holds more than this many distinct terms.
_MAX_COUNTED_TERMS = 400_000


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for what to redact and how strictly. Terms are lowercased alphanumeric tokens.

    - `alpha`: at 1, only terms that identify an entity are risky; higher values are stricter.
    - `window`: the number of terms on each side of a mention that form its context. Terms outside
      all of an entity's context windows are assigned to the context of its first mention.
    - `min_contexts`: the minimum number of distinct contexts in which a term and entity co-occur.
      Chance co-occurrences and duplicate texts would otherwise look like perfect evidence.
    - `protected_terms`: entities to protect besides detected PII, such as names or diagnoses.
    - `broader`: maps each term to its hypernym. This and `protected_terms` are sent to every task.
    - `everywhere`: also redact risky terms in documents that do not mention their entity.
    """

    alpha: float = 1.5
    window: int = 20
    min_contexts: int = 3
    protected_terms: Collection[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all protected entity mentions in `text`."""
        return find_personal_data(text) + _find_term_spans(
            text, self.protected_terms, "protected"
        )

    def generalisations(self, term: str) -> list[str]:
        """Return `term` followed by its successive hypernyms, stopping at a cycle."""
        chain = [term]
        while (term := self.broader.get(term)) and term not in chain:
            chain.append(term)
        return chain

    def implied(self, words: Collection[str]) -> set[str]:
        """Return the lowercased words and all their hypernyms."""
        terms = set(map(str.lower, words))
        return terms.union(*map(self.generalisations, self.broader.keys() & terms))


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact `text` and add `spans` with the kind, start, end and replacement of each redaction.

    Mentions are replaced by a placeholder such as `[EMAIL]`. In every document that mentions an
    entity, its risky terms are replaced by their closest safe hypernym, or `[REDACTED]` if there is
    none; these spans have kind `term`. Spans use code point offsets into the original text and are
    ordered by kind, then start. Overlapping spans share a single replacement.

    Texts with nothing to redact, including nulls, are returned unchanged and are not shuffled.
    """
    aliased = AliasedFrame(docs)
    text = aliased["text"]
    keyed = aliased.rows.withColumns(
        {"doc_id": aliased["doc_id"], "text_hash": xxhash64(text)}
    )
    risky_terms = _find_risky_terms(keyed.select(*_ROW_KEY, text.alias("text")), policy)

    @udf("boolean", useArrow=True)
    def has_mention(text: str | None) -> bool:
        return bool(text and policy.mentions(text))

    @udf(f"struct<text string, spans {_SPANS_SCHEMA}>", useArrow=True)
    def redact(text: str | None, terms: list[str] | None) -> tuple:
        return _sanitise_text(text, set(terms or ()), policy) if text else (text, [])

    is_candidate = lit(True) if policy.everywhere else has_mention(text)
    unchanged = struct(text.alias("text"), array().cast(_SPANS_SCHEMA).alias("spans"))
    passthrough = keyed.filter(~is_candidate).select(
        *aliased.columns, unchanged.alias("result")
    )
    redacted = join_to_texts(keyed.filter(is_candidate), risky_terms, _ROW_KEY).select(
        *aliased.columns, redact(text, "terms").alias("result")
    )
    return aliased.restore(
        passthrough.union(redacted), text=col("result.text"), spans=col("result.spans")
    )


def compute_term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Compute `disclosure` (PMI / IC) for each `entity` and `term` co-occurring in enough contexts.

    The score is 1 if the term occurs only in documents that mention the entity, and null if every
    document mentions the entity.
    """
    texts = docs.select("text")
    return _compute_disclosure_scores(
        texts, _document_entity_pairs(texts, policy), policy
    )


@stores_result
def _find_risky_terms(rows: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the `terms` to redact for each row that contains risky terms."""
    doc_entities = _document_entity_pairs(rows, policy)
    scores = _compute_disclosure_scores(rows.select("text"), doc_entities, policy)
    risky_pairs = stored(
        scores.filter(col("disclosure") * policy.alpha >= 1).select("entity", "term")
    )
    if policy.everywhere:
        terms = map_texts(
            rows, lambda text: zip(policy.implied(_extract_terms(text))), "term string"
        )
        matches = null_safe_join(terms, risky_pairs, ["term"], "left_semi")
    else:
        terms = doc_entities.select(*_ROW_KEY, "entity", explode("terms").alias("term"))
        matches = null_safe_join(terms, risky_pairs, ["entity", "term"], "left_semi")
    return matches.groupBy(*_ROW_KEY).agg(collect_set("term").alias("terms"))


def _compute_disclosure_scores(
    texts: DataFrame, doc_entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    entity_counts = doc_entities.groupBy("entity").agg(count("*").alias("n_entity"))
    pair_counts = stored(
        _entity_term_cooccurrences(doc_entities)
        .groupBy("entity", "term")
        .agg(
            count_if("counts").alias("n_both"),
            count_distinct("context").alias("n_contexts"),
        )
        .filter(col("n_contexts") >= policy.min_contexts)
    )
    counts = null_safe_join(
        null_safe_join(pair_counts, entity_counts, ["entity"]),
        _document_frequencies(texts, policy),
        ["term"],
    )
    prior = col("n_entity") / max(texts.count(), 1)
    disclosure = 1 - try_divide(log(col("n_both") / col("n_term")), log(prior))
    return counts.withColumn("disclosure", disclosure)


def _entity_term_cooccurrences(doc_entities: DataFrame) -> DataFrame:
    """Pair each `entity` with every `term` in its documents and their co-occurrence `context`.

    `counts` is true for one row per document, entity and term, so each document is counted once.
    """

    def make_group(context: Column, terms: Column, is_counted: bool) -> Column:
        return struct(
            context.alias("context"),
            terms.alias("met"),
            lit(is_counted).alias("counts"),
        )

    context_terms = flatten("near")
    context_groups = zip_with(
        "contexts", "near", lambda context, terms: make_group(context, terms, False)
    )
    doc_groups = array(
        make_group(col("contexts")[0], array_except("terms", context_terms), True),
        make_group(
            lit(None).cast("binary"), array_union(context_terms, "inside"), True
        ),
    )
    groups = doc_entities.select("entity", inline(concat(context_groups, doc_groups)))
    return groups.select("entity", "context", "counts", explode("met").alias("term"))


def _document_entity_pairs(rows: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per document and mentioned entity, with all of the document's terms.

    Entities with too few contexts across the corpus cannot have risky terms and are filtered out.
    """
    doc_terms = stored(
        _extract_mention_terms(rows, policy).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    mentions = doc_terms.select("row", inline("named"))
    frequent_entities = (
        mentions.select("entity", explode("contexts").alias("context"))
        .groupBy("entity")
        .agg(count_distinct("context").alias("n_contexts"))
        .filter(col("n_contexts") >= policy.min_contexts)
    )
    mentions = stored(
        null_safe_join(mentions, frequent_entities, ["entity"], "left_semi")
    )
    return join_to_texts(doc_terms.drop("named"), mentions, ["row"], "inner")


def _extract_mention_terms(rows: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Extract terms and entity contexts from each text that contains a mention.

    `terms` holds the terms outside mentions and `inside` those found only within them. `named`
    lists each entity with its context window terms (`near`) and window hashes (`contexts`).
    """

    def extract_contexts(text: str | None) -> Iterator[tuple]:
        if not (mentions := policy.mentions(text or "")):
            return
        starts, words = [], []
        for match in _TERM_PATTERN.finditer(_mask_spans(text, mentions)):
            starts.append(match.start())
            words.append(match[0])
        entity_contexts: dict[str, dict[bytes, list[str]]] = {}
        for kind, start, end in mentions:
            value = text[start:end].lower()
            entity = f"{kind}:{extract_digits(value) if kind in ('card', 'phone') else value}"
            index = bisect_left(starts, start)
            context_words = words[max(index - policy.window, 0) : index + policy.window]
            context_hash = xxhash.xxh3_64_digest(" ".join(context_words))
            entity_contexts.setdefault(entity, {})[context_hash] = list(
                policy.implied(context_words)
            )
        terms = policy.implied(words)
        entities = [
            (entity, list(contexts), list(contexts.values()))
            for entity, contexts in entity_contexts.items()
        ]
        yield list(terms), list(policy.implied(_extract_terms(text)) - terms), entities

    return map_texts(
        rows,
        extract_contexts,
        f"terms array<string>, inside array<string>, named {_MENTIONS_SCHEMA}",
    )


def _document_frequencies(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Count the documents that contain each term or one of its hyponyms."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [
                pa.array(list(counts), pa.string()),
                pa.array(counts.values(), pa.int64()),
            ]
            counts.clear()
            return pa.record_batch(columns, ["term", "count"])

        for batch in slice_batches(batches, "text"):
            for text in batch["text"].to_pylist():
                counts.update(policy.implied(_extract_terms(text)))
            if len(counts) > _MAX_COUNTED_TERMS:
                yield flush()
        yield flush()

    partial_counts = texts.mapInArrow(count_terms, "term string, count long")
    return partial_counts.groupBy("term").agg(F.sum("count").alias("n_term"))


def _sanitise_text(
    text: str, risky_terms: set[str], policy: RedactionPolicy
) -> tuple[str, list[tuple]]:
    def get_replacement(term: str) -> str:
        candidates = (
            hypernym
            for hypernym in policy.generalisations(term.lower())
            if hypernym not in risky_terms
        )
        return next(
            (term for term in candidates if term not in policy.protected_terms),
            "[REDACTED]",
        )

    mentions = policy.mentions(text)
    term_spans = _find_term_spans(_mask_spans(text, mentions), risky_terms, "term")
    edits = [(*span, f"[{span.kind.upper()}]") for span in mentions]
    edits += [
        (*span, get_replacement(text[span.start : span.end])) for span in term_spans
    ]
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(
        edits, key=lambda edit: (edit[1], -edit[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]), edits


def _extract_terms(text: str | None) -> list[str]:
    return _TERM_PATTERN.findall(text or "")


def _find_term_spans(text: str, terms: Collection[str], kind: str) -> list[Span]:
    matches = _TERM_PATTERN.finditer(text) if terms else ()
    return [Span(kind, *match.span()) for match in matches if match[0].lower() in terms]


def _mask_spans(text: str, spans: Collection[Span]) -> str:
    characters = list(text)
    for _, start, end in spans:
        characters[start:end] = " " * (end - start)
    return "".join(characters)
