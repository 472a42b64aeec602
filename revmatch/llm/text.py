"""Column expressions for working with words delimited by ASCII whitespace."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    explode,
    lit,
    size,
    split,
    transform,
    translate,
)

# In Spark regexes, whitespace is the space character plus tab through carriage return (0x09-0x0D).
SPACE = r"\s"
NOT_SPACE = r"\S"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split `text` into an array of words."""
    return array_remove(split(null_to_empty(text), SPACE), "")


def word_count(text: Column | str) -> Column:
    """Count the words in `text`."""
    return size(words(text)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate `text` after `count` words, preserving the original whitespace."""
    spaced_words = split(text, f"(?<={NOT_SPACE})(?={SPACE})")
    return array_join(F.slice(spaced_words, 1, count.cast("int")), "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Spark can inline a plain column into a lambda, which would recompute it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Return a column that is evaluated once per row, even if downstream filters reference it."""
    return explode(array(value))
