"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last return the document columns and pass through any extra columns unchanged,
regardless of their names. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from epitally.llm.decontamination import drop_contaminated
from epitally.llm.encoding import resolve_tokenizer_path
from epitally.llm.frames import materialise_to_disk
from epitally.llm.jaccard import drop_near_duplicates
from epitally.llm.language import fit_language_model, identify_languages
from epitally.llm.packing import pack_documents
from epitally.llm.queries import PACKING_END_ID, WORD_VOCABULARY
from epitally.llm.substrings import remove_repeated_passages
from epitally.operators.balance import repartition_small_scan
from epitally.session import work_folder
from epitally.sources.files import scratch_folder
from epitally.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that are confidently identified as one of the corpus languages.

    The corpus languages are the distinct values of ``lang``. A document's ``lang`` is used as its
    declared language and its ``source`` as its host; either may be null. Documents whose text is
    null or contains no letters are dropped.
    """
    classified_df = identify_languages(
        _pack_as_struct(docs),
        fit_language_model(docs),
        text=col("doc.text"),
        declared=col("doc.lang"),
        host=col("doc.source"),
    )
    return classified_df.filter("accepted").select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Documents with null or blank text are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that repeat an earlier 20-word window and drop documents left empty.

    ``n_chars`` is recomputed for modified text. Documents with nothing removed, including those
    with null or empty text, are returned unchanged. Duplicate rows get the same result.
    """
    nested_df = _pack_as_struct(docs).select("doc", "doc.doc_id", "doc.text")
    deduped_df = remove_repeated_passages(
        nested_df.withColumn("doc", col("doc").dropFields("text"))
    )
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("doc.n_chars"))
    doc = col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    return filtered_df.select(*[doc[name].alias(name) for name in docs.columns])


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Documents with null or empty text are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every document and return its token ids as segments of 4096-token sequences.

    Null or empty text produces only the end token id. Every row is packed, and only its id and
    text are read.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_VOCABULARY), end_id=PACKING_END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared folder.

    Each intermediate table is deleted once the next is written, so only the final output remains.
    """
    df = read_table(spark, data_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as previous_cleanup:
        for name, stage in filter_stages:
            with ExitStack() as current_cleanup:
                folder = current_cleanup.enter_context(scratch_folder(spark, name))
                df = materialise_to_disk(
                    stage(spark, repartition_small_scan(df), data_dir), folder
                )
                previous_cleanup.close()
                previous_cleanup.push(current_cleanup.pop_all())
        return materialise_to_disk(
            last_stage(spark, repartition_small_scan(df), data_dir),
            work_folder(spark, last_name),
        )


def _pack_as_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct so that operator output cannot overwrite them."""
    return docs.select(struct("*").alias("doc"))
