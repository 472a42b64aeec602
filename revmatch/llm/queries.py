"""Queries that run each corpus operator on a full table with production parameters."""

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    udf,
)

from revmatch.llm import personal_data
from revmatch.llm.chunk_dedup import remove_repeated_passages
from revmatch.llm.frames import stored
from revmatch.llm.html_text import extract_text
from revmatch.llm.jaccard_join import near_duplicate_components
from revmatch.llm.mixing import plan_mix
from revmatch.llm.multi_index import build_index, fit_quantiser, search
from revmatch.llm.packing import pack_documents
from revmatch.llm.quality_model import fit_quality_model
from revmatch.llm.quality_rules import apply_quality_rules
from revmatch.llm.sanitising import sanitise
from revmatch.llm.text_statistics import text_statistics
from revmatch.llm.tokens import Vocabulary
from revmatch.llm.url_filter import RULES_SCHEMA, apply_url_rules
from revmatch.sources.tables import small_table

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_components(read_corpus_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose ID is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    quantiser = fit_quantiser(vectors)
    return search(
        build_index(vectors, quantiser), quantiser, vectors.filter("vec_id % 50 = 0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_text(pages).select("page_id", "url", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences of up to 2,048 tokens."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and list each chunk with a CRC-32 of its token IDs as 32-bit integers.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = Vocabulary(path, EOS_TOKEN_ID)
    id_type = vocabulary.id_type

    @udf("long", useArrow=True)
    def checksum(token_ids: bytes) -> int:
        return zlib.crc32(np.frombuffer(token_ids, id_type).astype("<u4"))

    return pack_documents(docs, vocabulary).select(
        *("doc_id", "start", "length"),
        checksum("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "tier", "step_id", "copy"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and report their locations."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and the spans of its PII and any terms that disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitise(docs).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PII_TYPES
        ],
        sha2(format_spans(filter_spans(*personal_data.PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document, cycling source weights 1, 2, 3, for up to 3 epochs."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by a URL rule, matched directly or through an alias."""
    rules = small_table(spark, URL_RULES, RULES_SCHEMA)
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model, holding out a third of the IDs, and score every document."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = stored(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    examples = doc_stats.join(
        labels.select("doc_id", col("quality").alias("label")), "doc_id"
    )
    model = fit_quality_model(examples)
    scored = doc_stats.select(
        "doc_id", held_out, model.score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it is kept after per-source boilerplate removal."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_lines_removed", "n_words_removed"),
    )
