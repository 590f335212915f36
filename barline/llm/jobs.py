"""Corpus jobs over the ``documents`` and ``pages`` tables, one per operator.

Each job takes ``(spark, tables_dir)``, applies its operator to the whole table and returns one
row per document, piece, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.common import documents


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold() -> Column:
    """0 to 4 by document id; jobs that learn keep one fold out."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def lattice_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned without fold 1."""
    from barline.llm.lattice import score_documents

    docs = documents(spark, root).select("doc_id", "text", (_fold() != 1).alias("learn"))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_documents(docs, model).select(
        "doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned without fold 0."""
    from barline.llm.language import identify_languages, learn_languages

    docs = documents(spark, root).select("doc_id", "text", "lang", (_fold() == 0).alias("held_out"))
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weights 3, 1, 2 takes of every document."""
    from barline.llm.mixing import mix_sources

    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return mix_sources(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "draws")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document at a shingle similarity of 0.85."""
    from barline.llm.near_duplicates import near_duplicates

    return near_duplicates(documents(spark, root))


URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by listed rules, else by rules mined from all pages."""
    from barline.llm.url_rules import judge_urls

    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return judge_urls(pages, URL_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every token of every document in training sequences of 2,048 tokens."""
    from barline.llm.packing import pack_documents

    return pack_documents(documents(spark, root), _tokenizer())


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and failed rules of every document, and the verdict of the newest policy."""
    from barline.llm.quality import passes, rule_ledger

    ledger = rule_ledger(documents(spark, root))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", (~passes(1)).alias("base_failed"),
                         passes(2).alias("kept"), "failed")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and sum up each document."""
    import uuid

    from barline.llm.token_files import read_token_files, write_token_files
    from barline.session import table_path

    path = table_path(spark, f"token_files-{uuid.uuid4().hex}")
    write_token_files(documents(spark, root), path, _tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                F.crc32("ids").alias("ids_crc32"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every value in a document that looks like a credential, scored; values only as hashes."""
    from barline.llm.secrets import find_secrets

    return find_secrets(documents(spark, root)).select(
        "doc_id", F.sha2("value", 256).alias("value_sha256"),
        F.length("value").alias("value_chars"), "score", "is_secret")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    from barline.llm.ranked_search import search

    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return search(documents(spark, root), items)


def conversation_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every shared beginning of conversations that continue a thread's first turns.

    Conversation ``c`` continues the thread ``c - c % 100``: it takes that thread's first ``h`` turns
    in place of its own, with ``h`` the crc32 of its id modulo 6.
    """
    from barline.llm.prefix_tree import digest_turns, graft_threads, prefix_tree

    turns = digest_turns(spark.read.parquet(f"{root.rstrip('/')}/conversations.parquet"))
    thread = F.col("conv_id") - F.col("conv_id") % 100
    return prefix_tree(graft_threads(turns, thread, F.crc32(F.col("conv_id").cast("string")) % 6, 5))


def similar_document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of every document under links of shingle similarity from 0.8."""
    from barline.llm.parity_join import similar_classes

    return similar_classes(documents(spark, root))
