"""Predefined corpus jobs. Each takes ``(spark, tables_dir)`` and processes a full table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from wordahead.llm import bpe, licenses, mixing, simhash, warc
from wordahead.llm.embedding_dedup import EmbeddingDedup
from wordahead.llm.frames import encode_utf8
from wordahead.llm.line_dedup import LineDedup
from wordahead.llm.quality import QualityClassifier
from wordahead.llm.substring_dedup import SubstringDedup
from wordahead.plans.tables import Tables
from wordahead.runtime import new_scratch_dir

# Weight by the square root of size, which upweights small sources without outweighing large ones.
SOURCE_WEIGHTS = mixing.tempered_weights(0.5)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is a few small files."""
    documents = read_table(spark, tables_dir, "documents")
    if len(documents.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return documents
    return Tables(spark, tables_dir).spread("documents", documents)


def is_held_out() -> Column:
    """Return true for the third of the documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_classifier(documents: DataFrame, tables_dir: str) -> QualityClassifier:
    labels = read_table(documents.sparkSession, tables_dir, "labels")
    return QualityClassifier.fit(documents, labels.filter(~is_held_out()))


def load_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the jobs' tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return bpe.BytePairCodec.load(directory / TOKENIZER_FILE)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, upsampling or downsampling sources by weight."""
    return mixing.mix_sources(
        read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, tables_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's count of same-label near duplicates and its connected component."""
    return EmbeddingDedup().apply(read_table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document."""
    documents = read_documents(spark, tables_dir)
    scored_df = fit_quality_classifier(documents, tables_dir).score(documents)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document removal stats."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    n_bytes = length(encode_utf8("text")).cast("long")
    return (
        SubstringDedup()
        .apply(documents)
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            (n_bytes - length("kept")).alias("n_removed"),
            size("removed_spans").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


def warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages as WARC records, read them back and return each record's metadata."""
    archive = warc.WarcArchive(spark, new_scratch_dir(spark, "warc"))
    archive.write_pages(read_table(spark, tables_dir, "pages"))
    record = col("record")
    return archive.read().select(
        warc.parse_page_id(warc.get_header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(col("payload")).alias("payload_digest"),
        warc.get_header_field(record, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.get_header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licences detected in each document and the supporting sentence ids."""
    scanned_df = licenses.scan_licenses(read_documents(spark, tables_dir))
    return scanned_df.select("doc_id", "license_status", "licenses", "sentence_ids")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of two."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    return LineDedup().apply(documents).withColumn("n_removed", size("removed_lines"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode(documents, load_codec(), decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
