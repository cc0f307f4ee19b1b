"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

Tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text). Every job works on the
whole table and on whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgrid.llm import (
    benchmark_leaks, bpe, disclosure, html_text, license_notices, line_templates, merkle_manifest, near_duplicates, quality_rules,
    secret_scan, spelling_variants, web_archive, winnowing,
)
from tillgrid.llm.common import read_table


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document and the terms that disclose it, as counts and spans."""
    return disclosure.disclosure_digests(read_table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def fingerprints_under_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprint of every document, before and after half of its text is replaced."""
    return winnowing.edit_robustness(read_table(spark, data_dir, "documents"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines whose template occurred in another document before."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by rules learnt from the labels."""
    return quality_rules.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or with substitutions."""
    return benchmark_leaks.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives, found through the capture index and read back."""
    return web_archive.archive_round_trip(read_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and decoded bytes of every document."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), bpe.rank_file())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as counts and spans."""
    return secret_scan.secret_digests(read_table(spark, data_dir, "documents"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document, wordings with a few edits included."""
    return license_notices.license_digests(read_table(spark, data_dir, "documents"))


def spelling_variants_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent word that it is a variant of."""
    words = spelling_variants.words_in(read_table(spark, data_dir, "documents"))
    return spelling_variants.group_variants(spelling_variants.word_counts(words))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle root of the documents and what proves that each is among them."""
    return merkle_manifest.manifest(read_table(spark, data_dir, "documents"))
