"""Build training sequences from raw documents: filter, deduplicate, mask PII, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the `documents` columns and pass any extra columns through unchanged.

Null text is scored and packed as an empty string, a null source is treated as a separate source, and a null id
is kept like any other id. Text is never truncated. The second stage reduces duplicate rows to one. Empty input
produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.dedup.minhash import drop_near_duplicates
from loomhouse.llm.frames import CompressedScratch
from loomhouse.llm.pii.detection import mask_personal_data
from loomhouse.llm.pii.examples import build_weak_examples
from loomhouse.llm.pii.tagger import train_tagger
from loomhouse.llm.queries import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    read_table,
    resolve_vocabulary_file,
)
from loomhouse.llm.training.mixing import mix_documents
from loomhouse.llm.training.packing import pack
from loomhouse.session import build_session
from loomhouse.storage.scratch import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, using a classifier trained on the labels in `sf_dir`."""
    return docs.where(fit_quality_model(spark, sf_dir).score(docs) >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII by replacing addresses, card numbers and phone numbers with placeholders."""
    masked = mask_personal_data(docs, train_tagger(build_weak_examples(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    return pack(docs, resolve_vocabulary_file())


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_people),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to Parquet and read by the next stage."""
    scratch = CompressedScratch(spark)
    previous_outputs = []
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = scratch.table(stage(spark, docs, sf_dir))
        scratch.free(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
