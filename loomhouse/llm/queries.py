"""Corpus operators with production settings. Each query takes a SparkSession and a data directory.

The directory contains the Parquet tables `documents`, `labels`, `embeddings` and `pages`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.dedup.embeddings import cluster_similar_vectors
from loomhouse.llm.dedup.minhash import MinHashConfig, cluster_near_duplicates
from loomhouse.llm.dedup.substrings import remove_duplicate_substrings
from loomhouse.llm.pii.detection import find_personal_data
from loomhouse.llm.pii.examples import build_weak_examples
from loomhouse.llm.pii.patterns import KINDS
from loomhouse.llm.pii.tagger import train_tagger
from loomhouse.llm.quality.classifier import QualityModel, train_quality_model
from loomhouse.llm.search.graph import build_index
from loomhouse.llm.search.nearest import find_nearest
from loomhouse.llm.training.mixing import build_mix_schedule
from loomhouse.llm.training.packing import pack
from loomhouse.llm.web.extraction import extract_text
from loomhouse.llm.web.url_filter import ALLOW, BLOCK, classify_urls

QUALITY_THRESHOLD = 0.3
# URL filter rules for the crawl: (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 35) -> DataFrame:
    """Remove duplicate passages and return each document's word counts and a hash of its remaining text."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Cluster embeddings by cosine similarity and return each one's near-duplicate links, cluster and keep flag."""
    return cluster_similar_vectors(read_table(spark, data_dir, "embeddings"), threshold)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each embedding whose id is divisible by `every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest(
        build_index(vectors), vectors.where(F.col("vec_id") % every == 0), k
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and batch assignment of each document chunk, with a checksum of its token ids.

    Each chunk occupies its own sequence, so its offset is always 0.
    """
    sequences = pack(
        read_table(spark, data_dir, "documents"), resolve_vocabulary_file(tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("bigint").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "batch_id",
    )


def minhash_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Return each document's MinHash near-duplicate cluster and keep flag."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words, percent)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    rules = F.inline(
        F.array([F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    ).alias("host", "path", "verdict")
    return classify_urls(
        read_table(spark, data_dir, "pages"), spark.range(1).select(rules)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing markup and boilerplate."""
    return extract_text(read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a hash of those matches, and all spans as `kind:start:end`."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = find_personal_data(docs, train_tagger(build_weak_examples(docs)))
    regex_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(format_spans(regex_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Flag the 20% of documents in the holdout set, whose labels are used only to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labels in `data_dir`, excluding the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .withColumn("label", F.col("quality"))
    )
    return train_quality_model(
        read_table(spark, data_dir, "documents"), labels, metadata=["n_chars"]
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets `threshold`."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality_model(spark, data_dir).score(docs)
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's read order and repeat count in a source-balanced training mix."""
    return build_mix_schedule(read_table(spark, data_dir, "documents")).drop("variant")


QUERIES = (
    substring_dedup,
    embedding_dedup,
    nearest_neighbours,
    packed_sequences,
    minhash_dedup,
    url_verdicts,
    main_texts,
    personal_data,
    quality_scores,
    source_mix,
)
