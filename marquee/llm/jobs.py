"""Runnable corpus jobs: each takes a session and a folder of ``<table>.parquet`` inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import exact_dedup, html_text, licences, line_dedup, mixing, packing, pii, quality, simhash, token_alignment, url_filter, weak_labels
from marquee.workspace import read_table

# Verdicts on parts of the web that people have decided.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score and verdict for every document."""
    return weak_labels.quality_scores(read_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents")).drop("row_hash")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return pii.span_digest(read_table(spark, tables_dir, "documents"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licences.licences(read_table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_plan(read_table(spark, tables_dir, "documents")).drop("source")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to fetch or drop every page, judged by its address; what addresses tell is learned from pages' texts."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judged_urls(pages, URL_RULES, labelled=url_filter.text_examples(pages))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many an earlier document holds, and a digest of the rest."""
    return line_dedup.line_report(read_table(spark, tables_dir, "documents"))


def token_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document."""
    return token_alignment.token_partners(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
