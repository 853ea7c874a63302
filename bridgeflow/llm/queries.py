"""Queries that run each corpus operator with default settings on the tables in a folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.llm import decontamination, simhash
from bridgeflow.llm.corpus import Corpus, round_trip_token_files
from bridgeflow.llm.digest_index import DigestIndex
from bridgeflow.llm.html_text import extract_text
from bridgeflow.llm.licenses import train_license_classifier
from bridgeflow.llm.mixing import plan_mixture
from bridgeflow.llm.pseudonyms import pseudonymize
from bridgeflow.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from bridgeflow.sources.scratch import allocate_scratch_dir

logger = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.bridgeflow.pseudonyms.secret"
SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

_INDEX_LOADS = 2


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return extract_text(Corpus(spark, folder).pages).select(
        "page_id", "url", "title", "text"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license family and the notices used to determine it."""
    licenses_df = train_license_classifier(spark).scan(Corpus(spark, folder).documents)
    return licenses_df.select("doc_id", "license_family", "spdx_id", "notices")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document for its text, using a new digest index."""
    index = DigestIndex(spark, allocate_scratch_dir(spark))
    return index.add(Corpus(spark, folder).documents, _INDEX_LOADS)


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity grade (harmless, mild or severe) and expected severity."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents.select("doc_id", "text")
    return corpus.severity_model().grade(docs).drop("text")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document using the secret set in `SECRET_CONFIG_KEY`."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, "")
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    return pseudonymize(
        Corpus(spark, folder).documents.select("doc_id", "text"), secret
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset, length and checksum, read from Huffman-coded token files."""
    return round_trip_token_files(Corpus(spark, folder).documents)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(Corpus(spark, folder).documents)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify page URLs as allowed or blocked by `SITE_RULES`, falling back to spam patterns."""
    pages = Corpus(spark, folder).pages.select("page_id", "url")
    classified_df = classify_urls(pages, build_rule_table(spark, SITE_RULES))
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Resample documents toward a more uniform source distribution, with one row per draw."""
    docs = Corpus(spark, folder).documents
    return plan_mixture(docs).apply(docs)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    corpus = Corpus(spark, folder)
    index = decontamination.build_temp_index(corpus.documents)
    return decontamination.measure_contamination(index, corpus.benchmark)
