"""Queries that run each corpus operator on a data directory's tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from epitally.llm.archive_reader import read_packages, resolve_revisits
from epitally.llm.archive_writer import write_packages
from epitally.llm.decontamination import find_contamination
from epitally.llm.embeddings import link_similar_vectors
from epitally.llm.encoding import resolve_tokenizer_path
from epitally.llm.frames import text_or_empty
from epitally.llm.infilling import fill_in_middle, restore_text
from epitally.llm.jaccard import link_near_duplicates
from epitally.llm.language import fit_language_model, identify_languages
from epitally.llm.licenses import scan_licenses
from epitally.llm.packing import pack_documents
from epitally.llm.substrings import remove_repeated_passages
from epitally.llm.token_counts import count_tokens
from epitally.llm.token_files import read_token_files, write_token_files
from epitally.llm.toxicity import fit_toxicity_model, score_toxicity
from epitally.llm.web import (
    extract_declared_language,
    extract_host,
    extract_visible_text,
)
from epitally.operators.balance import repartition_small_scan
from epitally.session import work_folder
from epitally.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 2
TOKEN_FILE_END_ID = 0
TOKEN_LIMIT = 1024
TOXICITY_THRESHOLD = 0.3
INFILLING_SEED = 7


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows; return word counts and a hash of each remaining text."""
    normalised_text = trim(
        regexp_replace(text_or_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the labelled documents."""
    model = fit_language_model(_read_documents(spark, data_dir))
    html, url = col("html"), col("url")
    pages = repartition_small_scan(read_table(spark, data_dir, "pages")).select(
        "page_id",
        extract_host(url).alias("host"),
        extract_declared_language(html).alias("declared"),
        extract_visible_text(html).alias("text"),
    )
    feature_cols = {name: col(name) for name in ("text", "declared", "host")}
    return identify_languages(pages, model, **feature_cols).drop("text")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.9.

    Returns each vector's edge count, its connected component, and whether it is kept as that
    component's representative.
    """
    clustered = link_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to the documents containing at least 80% of its 5-word shingles."""
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark_items).drop(
        "text_hash"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token training sequences and return the position of each piece."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_VOCABULARY),
        end_id=PACKING_END_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, read them back, and summarise each document."""
    output_dir = work_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        end_id=TOKEN_FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 0.8 Jaccard similarity on 5-word shingles."""
    clustered = link_near_duplicates(_read_documents(spark, data_dir))
    return clustered.select("doc_id", "n_shingles", "component_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_VOCABULARY)
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and their most restrictive category."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~is_held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle to every document; hash the output and restored text."""
    transformed = fill_in_middle(
        _read_documents(spark, data_dir), seed=INFILLING_SEED, percent=100
    )
    return transformed.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(col("text"), col("form")), 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages in ZIP packages, read them back, and resolve revisit records."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    records = read_packages(
        write_packages(pages, work_folder(spark, "web-archive"))
    ).selectExpr(
        "IF(problem IS NULL, bigint(page_id), raise_error(package || ': ' || problem)) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "nvl(payload_bytes, original.payload_bytes) AS payload_bytes",
        "nvl(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
