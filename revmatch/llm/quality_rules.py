"""Rule-based quality filtering: per-document text metrics and per-host boilerplate removal.

This module uses only Spark's built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from revmatch.llm.frames import (
    AliasedFrame,
    null_safe_join,
    join_to_texts,
    stored,
    stores_result,
)
from revmatch.llm.text import NOT_SPACE, let, evaluate_once, null_to_empty, words

SYMBOL_PATTERN = "[#*$%&|<>]"

_ROW_KEY = ["doc_id", "host", "digest"]


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents as `depleted`.

    A line is removed if it occurs in more than `max_documents` of a host's documents, regardless of
    host size. If `max_share` is set, it must also occur in more than that fraction of them. `host`
    is the grouping column. A document that loses lines is flagged as depleted if it retains fewer
    than `min_words_left` words or less than `min_share_left` of its original word count.
    """

    host: str = "source"
    max_documents: int = 5
    max_share: float | None = None
    min_words_left: int = 20
    min_share_left: float = 0.5


def with_text_metrics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add per-document metrics computed from `text`. All counts are 0 for null text.

    - `n_words`, `word_chars`: the word count and total word length in code points.
    - `n_symbols`: characters typical of markup and spam.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` of them repeated.
    """
    aliased = AliasedFrame(docs)
    text = null_to_empty(aliased["text"])
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    with_stats = aliased.rows.withColumn(
        "of_words", evaluate_once(let(words(text), _compute_word_stats))
    )
    n_words = col("of_words.count")
    n_repeat_words = col("of_words.repeated")
    return aliased.restore(
        with_stats,
        n_words=n_words,
        word_chars=col("of_words.chars"),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=let(lines, _count_duplicates).cast("long"),
        n_repeat_words=n_repeat_words,
        base_failed=(n_words < min_words)
        | (100 * n_repeat_words > max_repeat_percent * n_words),
    )


def remove_frequent_lines(
    docs: DataFrame, limits: BoilerplateThresholds = BoilerplateThresholds()
) -> DataFrame:
    """Remove boilerplate from `text`; add `n_lines_removed`, `n_words_removed` and `depleted`.

    Lines are compared after normalising case, whitespace and numbers. Identical texts count as one
    document, so exact duplicates and repeated rows do not turn a page into boilerplate. Blank lines
    and null texts are preserved.

    Near-duplicates share most of their lines, so removal would deplete the whole group. Instead,
    one representative keeps the lines specific to its group and loses only other boilerplate.

    Only line hashes are counted, using partial aggregation, so hot hosts or lines do not cause
    skew. Texts are shuffled once, by document, and only if the caller reads them.
    """
    return _apply_line_removal(docs, _find_frequent_lines(docs, limits), limits)


def apply_quality_rules(
    docs: DataFrame, limits: BoilerplateThresholds = BoilerplateThresholds()
) -> DataFrame:
    """Add text metrics, then remove boilerplate. `kept` marks documents that pass both checks."""
    cleaned = _apply_line_removal(
        with_text_metrics(docs), _find_frequent_lines(docs, limits), limits
    )
    return cleaned.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _with_row_key(aliased: AliasedFrame, host_col: str) -> DataFrame:
    values = aliased["doc_id"], aliased[host_col], unhex(md5(aliased["text"]))
    return aliased.rows.withColumns(dict(zip(_ROW_KEY, values)))


def _apply_line_removal(
    docs: DataFrame, boilerplate: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    aliased = AliasedFrame(docs)
    text = aliased["text"]
    line_numbers = col("numbers")
    has_boilerplate = col("numbers").isNotNull()
    return aliased.restore(
        join_to_texts(_with_row_key(aliased, limits.host), boilerplate, _ROW_KEY),
        text=when(has_boilerplate, _drop_lines(text, line_numbers)).otherwise(text),
        n_lines_removed=when(has_boilerplate, size(line_numbers))
        .otherwise(0)
        .cast("long"),
        n_words_removed=coalesce("words_gone", lit(0)).cast("long"),
        depleted=has_boilerplate & _leaves_too_few_words(col("words_gone"), limits),
    )


def _leaves_too_few_words(
    words_removed: Column, limits: BoilerplateThresholds
) -> Column:
    min_words = greatest(
        lit(limits.min_words_left), limits.min_share_left * col("all_words")
    )
    return col("all_words") - words_removed < min_words


@stores_result
def _find_frequent_lines(docs: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """Return the boilerplate line `numbers` and word counts for each document with boilerplate."""

    def sum_array(column: str) -> Column:
        return aggregate(column, lit(0), lambda acc, count: acc + count)

    aliased = AliasedFrame(docs)
    line_stats = transform(split(aliased["text"], "\n"), _describe_line).alias("lines")
    doc_stats = _with_row_key(aliased, limits.host).select(*_ROW_KEY, line_stats)
    doc_stats = stored(doc_stats.withColumn("all_words", sum_array("lines.words")))
    lines = doc_stats.select(*_ROW_KEY, "all_words", inline("lines")).filter(
        col("words") > 0
    )
    per_line = lines.groupBy("host", "hash").agg(
        count_distinct("digest").alias("with_line")
    )
    frequent_lines = per_line.filter(col("with_line") > limits.max_documents)
    if limits.max_share is not None:
        per_host = doc_stats.groupBy("host").agg(
            count_distinct("digest").alias("in_host")
        )
        candidates = null_safe_join(frequent_lines, per_host, ["host"])
        frequent_lines = candidates.filter(
            col("with_line") > limits.max_share * col("in_host")
        )
    boilerplate = (
        null_safe_join(
            lines, frequent_lines.select("host", "hash"), ["host", "hash"], "left_semi"
        )
        .groupBy(*_ROW_KEY, "all_words")
        .agg(collect_set(struct("number", "words", "hash")).alias("gone"))
        .withColumn("words_gone", sum_array("gone.words"))
    )
    return _exempt_group_representatives(stored(boilerplate), limits)


def _exempt_group_representatives(
    boilerplate: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Retain a group's lines in its representative if that keeps it from being depleted."""
    lines = boilerplate.select(*_ROW_KEY, inline("gone"))
    exemptions = (
        null_safe_join(
            lines,
            _select_group_representatives(boilerplate, limits),
            ["host", "hash", "digest"],
            "left_semi",
        )
        .groupBy(*_ROW_KEY)
        .agg(
            collect_list("number").alias("spared"), F.sum("words").alias("words_spared")
        )
    )
    line_numbers = col("gone.number")
    net_words_removed = col("words_gone") - col("words_spared")
    is_exempt = ~_leaves_too_few_words(net_words_removed, limits)
    return null_safe_join(boilerplate, exemptions, _ROW_KEY).select(
        *_ROW_KEY,
        "all_words",
        when(is_exempt, array_except(line_numbers, "spared"))
        .otherwise(line_numbers)
        .alias("numbers"),
        when(is_exempt, net_words_removed)
        .otherwise(col("words_gone"))
        .alias("words_gone"),
    )


def _select_group_representatives(
    boilerplate: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return the representative text's `digest` for each line specific to a near-duplicate group.

    A line qualifies if most texts containing it would be depleted and the rest are too few to make
    it frequent. All lines use the same ranking, so a group's lines select the same representative.
    """
    is_depleted = _leaves_too_few_words(col("words_gone"), limits)
    hashes = sort_array(array_distinct("gone.hash")).alias("hashes")
    texts = boilerplate.select(
        "host", "digest", "all_words", "words_gone", hashes
    ).distinct()
    return (
        texts.withColumn("hash", explode("hashes"))
        .groupBy("host", "hash")
        .agg(
            count_if(is_depleted).alias("copies"),
            count_if(~is_depleted).alias("others"),
            F.max(when(is_depleted, struct("words_gone", "all_words", "digest"))).alias(
                "fullest"
            ),
        )
        .filter(
            (col("others") < col("copies")) & (col("others") <= limits.max_documents)
        )
        .select("host", "hash", "fullest.digest")
    )


def _describe_line(line: Column, number: Column) -> Column:
    def build_line_stats(line_words: Column) -> Column:
        normalised = regexp_replace(lower(concat_ws(" ", line_words)), "[0-9]+", "0")
        return struct(
            number.alias("number"),
            size(line_words).alias("words"),
            xxhash64(normalised).alias("hash"),
        )

    return let(words(line), build_line_stats)


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda number: lines[number]), "\n")

    return let(split(text, "\n"), join_remaining_lines)


def _compute_word_stats(all_words: Column) -> Column:
    n_words = size(all_words)
    trigram_hashes = transform(
        sequence(lit(0), n_words - 3),
        lambda i: xxhash64(all_words[i], all_words[i + 1], all_words[i + 2]),
    )
    n_repeated = when(
        n_words > 3, let(trigram_hashes, _count_repeated_ngram_words)
    ).otherwise(0)
    return struct(
        n_words.cast("long").alias("count"),
        length(concat_ws("", all_words)).cast("long").alias("chars"),
        n_repeated.cast("long").alias("repeated"),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count words in repeated trigrams, sorting the hashes to avoid a shuffle or O(n^2) scan."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        starts = F.filter(sorted_ngrams, is_repeated)["at"]
        positions = flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
        return size(array_distinct(positions))

    ngrams = transform(
        windows, lambda value, i: struct(value.alias("hash"), i.alias("at"))
    )
    return when(
        _count_duplicates(windows) > 0, let(sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))
