"""Prepares the documents table for training: languages, duplicates, secrets, mix, sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before
has kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.common import documents, stored
from barline.llm.language import UNDETERMINED, identify_languages, learn_languages
from barline.llm.mixing import mix_sources
from barline.llm.near_duplicates import drop_near_duplicates
from barline.llm.packing import pack_documents
from barline.llm.secrets import redact_secrets


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays ambiguous.

    If no document names its language there is nothing to learn, and only those without letters go.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, model)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("lang_ambiguous")).select(
        *docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicate documents."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return redact_secrets(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take whole documents to the sources' target weights; a document taken twice is two rows."""
    drawn = (mix_sources(docs, whole_documents=True)
             .select(F.col("doc_id").alias("_id"), F.explode("draws").alias("_draw")))
    return docs.join(drawn, F.col("doc_id") == F.col("_id")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mixed documents and place them in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("source_mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
