"""Prepare a folder's documents for training: one stage after the other.

Each stage takes the documents that the one before kept, as a Parquet table, and
returns documents with the same columns; the last returns packed token sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.language import UNKNOWN, identify_languages, in_held_out_third, learn_languages
from pedalstat.llm.mixing import mix_sources, mixed_documents
from pedalstat.llm.packing import pack_documents
from pedalstat.llm.passages import shared_passages, without_passages
from pedalstat.llm.simhash import near_duplicates
from pedalstat.llm.tables import read_table
from pedalstat.session import new_work_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, for want of a letter.

    Texts in several languages stay. If no document has a language to learn from, all texts
    with a letter stay too.
    """
    model = learn_languages(docs, ~in_held_out_third())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The documents' own columns stay apart from the prediction's.
    judged = identify_languages(docs.select("text", F.struct("*").alias("doc")), model)
    return judged.where(F.col("lang_pred") != UNKNOWN).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return without_passages(docs, shared_passages(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources come to their weights."""
    return mixed_documents(docs, mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stored = new_work_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
