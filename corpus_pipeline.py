"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from wordahead.llm import bpe, jobs
from wordahead.llm.frames import pack_columns, staged, unpack_columns
from wordahead.llm.line_dedup import LineDedup, is_blank
from wordahead.llm.mixing import mix_sources
from wordahead.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return jobs.fit_quality_classifier(docs, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that become blank as a result.

    ``n_chars`` is recomputed. Texts that were already null or blank pass through unchanged.
    """
    deduped_df = LineDedup().apply(
        pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0) | ~is_blank(col("text"))
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return unpack_columns(filtered_df, updated_columns)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id per SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight and shuffle. Copies keep their id."""
    packed_df = pack_columns(docs, doc_id=col("doc_id"), source=col("source"))
    return unpack_columns(mix_sources(packed_df, jobs.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text."""
    encoded_df = bpe.encode(docs, jobs.load_codec(), decoded=True)
    with_counts_df = encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))
    return with_counts_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each intermediate result as Parquet."""
    docs = jobs.read_documents(spark, sf_dir)
    *intermediate_stages, (_, last_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = staged(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
