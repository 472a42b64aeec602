"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last return the five-column documents schema, with `n_chars` recomputed. Extra columns are
ignored, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from revmatch.llm.frames import stored
from revmatch.llm.jaccard_join import drop_near_duplicates
from revmatch.llm.mixing import apply_mix, plan_mix
from revmatch.llm.quality_rules import apply_quality_rules
from revmatch.llm.queries import SOURCE_WEIGHTS, packing_manifest, read_corpus_table
from revmatch.llm.sanitising import sanitise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive and boilerplate-heavy texts."""
    return _select_document_columns(apply_quality_rules(docs).filter("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates, and drop rows with a null id."""
    return _select_document_columns(drop_near_duplicates(docs))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it. No rows are dropped, and null text stays null."""
    return _select_document_columns(sanitise(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, and drop texts with no words."""
    return _select_document_columns(apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequence packing manifest from all rows, treating null text as empty."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    n_chars = length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)
