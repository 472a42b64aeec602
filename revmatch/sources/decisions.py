"""Read a decision log stored as Markdown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    trim,
)

# Captures the ID, tag and title of a heading such as "## D-05 · [MODEL] Ledger first".
_HEADING_PATTERN = r"\A## D-(\d+)(?:[^\[\w\r\n]*\[(\w+)\])?[ ·:-]*(.*)"
_TOPIC_LINE_PATTERN = r"(?m)^Topic: *(.*\S)"


def read_decision_log(spark: SparkSession, path: str) -> DataFrame:
    """Parse one or more Markdown files into `decision_log` rows, one per entry.

    An entry spans from its heading to the next one. An optional `Topic: name` line gives the topic
    of the findings that the entry explains.
    """
    documents = spark.read.text(path, wholetext=True)
    entries = documents.select(
        explode(split("value", r"(?m)^(?=## D-\d)")).alias("entry")
    )
    body = regexp_replace("entry", _HEADING_PATTERN, "")
    return entries.filter(col("entry").rlike(_HEADING_PATTERN)).select(
        regexp_extract("entry", _HEADING_PATTERN, 1).cast("long").alias("decision_id"),
        nullif(regexp_extract("entry", _HEADING_PATTERN, 2), lit("")).alias("tag"),
        nullif(regexp_extract("entry", _TOPIC_LINE_PATTERN, 1), lit("")).alias("topic"),
        trim(regexp_extract("entry", _HEADING_PATTERN, 3)).alias("title"),
        regexp_replace(body, r"\A\s+|\s*(\n---+\s*)?\z", "").alias("body"),
    )
