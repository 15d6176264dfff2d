"""Queries that run the corpus operators on full tables, reporting large results as digests.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafledger.llm import warc
from leafledger.llm.bpe import encode_and_decode
from leafledger.llm.collocations import mine_collocations
from leafledger.llm.columns import to_utf8_bytes
from leafledger.llm.decontamination import find_contamination
from leafledger.llm.exact_dedup import find_exact_duplicates
from leafledger.llm.jaccard_join import jaccard_components
from leafledger.llm.main_text import extract_main_text
from leafledger.llm.merkle import build_manifest, compute_root_from_proof, leaf_digest
from leafledger.llm.neighbours import build_index, search_index
from leafledger.llm.secret_scan import BASE_RULES, scan_secrets
from leafledger.llm.sharding import interleave_shards
from leafledger.llm.token_counts import count_tokens
from leafledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from leafledger.llm.warc_files import CorruptArchiveError
from leafledger.operators.joins import lookup
from leafledger.runtime import materialize, new_scratch_path
from leafledger.sources.inputs import scan_table

TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 1024
N_SHARDS = 16
N_NEIGHBOURS = 20
QUERY_ONE_IN = 20

_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_table(spark, f"{data_dir}/{name}.parquet")


def find_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, using ``source`` as the owner.

    All base rule matches are reported. A value that occurs in only one source and looks randomly
    generated gets an additional span of kind ``live``, whether or not a base rule matched it.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = scan_secrets(docs, owner_column="source", repository_column="doc_id")
    n_base_rules = len(BASE_RULES)
    spans = findings.selectExpr(
        "doc_id",
        f"""transform(filter(findings, f -> f.rule_no < {n_base_rules}),
                      f -> struct(f.start, f.rule_no, f.end, f.kind)) AS base""",
        f"""array_distinct(transform(filter(findings, f -> f.verdict = 'live'), f -> struct(
                f.value_start AS start, {n_base_rules} AS rule_no, f.end, 'live' AS kind))) AS live""",
        "bigint(size(filter(findings, f -> f.verdict = 'example'))) AS n_example",
    )

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = (rule.kind for rule in BASE_RULES)
    return spans.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('sort_array(concat(base, live))')} AS spans",
        "bigint(size(live)) AS n_live",
        "n_example",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, find_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    ).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded bytes."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids`` along with the `token_round_trip` digests."""
    ranks_path = find_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return encode_and_decode(docs, ranks_path).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, normalize them, and report their records.

    Sizes and digests are computed from the payloads read back. A revisit record takes them from
    the response record it refers to.
    """
    folder = folder or new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/streams")
    files = warc.normalize_archives(spark, f"{folder}/streams", f"{folder}/seekable")
    if corrupt_file := files.dropna(subset="problem").first():
        raise CorruptArchiveError(f"{corrupt_file.source}: {corrupt_file.problem}")

    def get_header(name: str) -> Column:
        return F.col("fields")[name]

    records = warc.read_records(warc.read_index(spark, f"{folder}/seekable")).select(
        get_header("warc-page-id").cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        warc.sha1_base32(F.col("payload")).alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        F.coalesce(get_header("warc-refers-to"), get_header("warc-record-id")).alias(
            "response_id"
        ),
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'").withColumnRenamed(
        "page_id", "original"
    )
    responses = responses.drop("record_type").distinct()
    records = records.select("page_id", "record_type", "response_id")
    return lookup(records, responses, ["response_id"], ["page_id"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, NULL) AS refers_to",
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with balanced row counts, stratified by source."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(to_utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return interleave_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    groups = jaccard_components(
        read_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the ``held_out`` third."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a model on the ``labels`` table, excluding the rows held out for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(f"NOT {_HOLDOUT_CONDITION}"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and pick one per group to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each document's Merkle inclusion proof, and show that modified documents fail.

    For about half of the documents, selected by a checksum of the id, the proof is checked against
    the text with its newlines removed. Those that contained newlines are then not ``verified``.
    """
    metadata_columns = "doc_id", "source", "lang", "n_chars"
    is_tampered = F.expr("crc32(string(doc_id)) % 2 = 0")
    tampered_leaf = leaf_digest(*metadata_columns, F.replace("text", F.lit("\n")))
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        leaf_digest(*metadata_columns, "text").alias("leaf"),
        F.when(is_tampered, tampered_leaf).alias("changed_leaf"),
    )
    computed_root = compute_root_from_proof(F.coalesce("changed_leaf", "leaf"))
    return (
        build_manifest(leaves)
        .withColumn("folded_root", computed_root)
        .selectExpr(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "sha2(array_join(transform(proof, s -> s.before || s.after), ''), 256) AS proof_sha256",
            "folded_root",
            "folded_root = root AS verified",
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors, and find the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(f"vec_id % {QUERY_ONE_IN} = 0")
    return search_index(build_index(vectors), query_vectors, N_NEIGHBOURS)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations of two to four words in each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
