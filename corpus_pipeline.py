"""Convert a folder's documents into training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
but the last only filters rows and passes all columns through unchanged, regardless of their names
or null values. Null text is treated as empty, so one row without text reaches the output, with no
tokens. Long texts are not truncated. Deduplication keeps one row per group and breaks ties by the
smallest id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafledger.llm.decontamination import drop_contaminated
from leafledger.llm.exact_dedup import drop_exact_duplicates
from leafledger.llm.jaccard_join import drop_near_duplicates
from leafledger.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    tokenize_documents,
    train_toxicity_model,
)
from leafledger.llm.toxicity import drop_toxic
from leafledger.runtime import hadoop_path, new_scratch_path, scratch_scope
from leafledger.sources.inputs import scan_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests to verify the encode/decode round trip."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to shared storage and reading it back.

    Each intermediate directory created by this run is deleted once the next stage is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        if previous_dir:
            fs, path = hadoop_path(spark, previous_dir)
            fs.delete(path, True)
        docs = scan_table(spark, output_dir)
        previous_dir = output_dir
    return docs
