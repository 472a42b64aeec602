"""Language-agnostic statistics on text structure."""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Unicode categories: upper and lower case, numbers, punctuation, symbols, spaces and controls.
_UNICODE_CATEGORIES = ("Lu", "Ll", "N", "P", "S", "Z", "C")

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "repeated_words",
    "top_word",
    "doubled_words",
    "repeated_trigrams",
    "short_words",
    "repeated_lines",
    "unfinished_lines",
    *(f"category_{category}" for category in _UNICODE_CATEGORIES),
)


def text_statistics(text: Column | str) -> Column:
    """Compute an array of statistics in `STATISTIC_NAMES` order; all 0 for null or empty text."""

    @arrow_udf("array<double>")
    def compute_batch_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        category_cache = _CategoryCache()
        for texts in batches:
            rows = [
                _compute_statistics(text.as_py() or "", category_cache)
                for text in texts
            ]
            yield pa.array(rows, pa.list_(pa.float64()))

    return compute_batch_statistics(text)


class _CategoryCache(dict):
    """Cache each code point's index in `_UNICODE_CATEGORIES`, or one past the end if unlisted."""

    def __missing__(self, code_point: int) -> int:
        category = unicodedata.category(chr(code_point))
        indices = (
            i
            for i, prefix in enumerate(_UNICODE_CATEGORIES)
            if category.startswith(prefix)
        )
        return self.setdefault(code_point, next(indices, len(_UNICODE_CATEGORIES)))

    def shares(self, text: str) -> np.ndarray:
        counts = np.bincount(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), minlength=1
        )
        code_points = np.flatnonzero(counts)
        indices = np.array(
            [self[code_point] for code_point in code_points.tolist()], np.intp
        )
        return np.bincount(indices, counts[code_points], len(_UNICODE_CATEGORIES) + 1)[
            :-1
        ] / max(len(text), 1)


def _compute_statistics(text: str, category_cache: _CategoryCache) -> list[float]:
    words = text.split()
    lines = [stripped for line in text.split("\n") if (stripped := line.strip())]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    trigrams = set(zip(words, words[1:], words[2:]))
    sizes = [len(words), word_lengths.sum() / n_words, len(words) / n_lines]
    ratios = [
        (len(words) - len(word_counts)) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (max(len(words) - 2, 0) - len(trigrams)) / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] not in ".!?\"'。" for line in lines) / n_lines,
        *category_cache.shares(text),
    ]
    # Most texts have small ratios; a square root transform spreads them out.
    return [*map(log1p, sizes), *np.sqrt(ratios).tolist()]
