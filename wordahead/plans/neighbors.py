"""Jobs that search, cluster and evaluate embeddings by cosine similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, lit

from wordahead.functions.vectors import all_finite, is_zero
from wordahead.operators.clustering import ApproximateSearch, fit_spherical_kmeans
from wordahead.operators.neighbors import (
    NUM_NEIGHBORS,
    is_valid_query,
    find_all_neighbors,
)
from wordahead.operators.probes import analogy_ranks, similarity_by_suite
from wordahead.operators.vocabulary import count_words_per_token
from wordahead.runtime import checkpoint, new_scratch_dir, get_parallelism
from wordahead.sources.exports import export_csv
from wordahead.plans.tables import Tables


def nearest_to_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ``k`` nearest tokens to each query vector, skipping the top match."""
    tables = Tables(spark, tables_dir).load("vectors", "search")
    queries = _get_valid_vector_requests(tables).filter(col("k") >= 1)
    return tables.search.nearest(queries).withColumnRenamed("neighbor_id", "token_id")


def nearest_to_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each requested token's five nearest neighbors, searching once per distinct token."""
    tables = Tables(spark, tables_dir)
    requests = tables.read("neighbor_requests").select("request_id", "token_id")
    distinct_tokens = requests.select("token_id").distinct()
    requested_vectors = tables.read("token_vectors").join(distinct_tokens, "token_id")
    neighbors = tables.search.nearest(_build_token_queries(requested_vectors))
    return requests.join(neighbors, "token_id").drop("token_id")


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each query vector's similarity to all tokens, as a baseline for neighbor scores."""
    tables = Tables(spark, tables_dir).load("vectors", "search")
    return tables.search.describe_scores(_get_valid_vector_requests(tables))


def vocabulary_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each corpus token's five nearest corpus tokens to CSV, labeled with their words."""
    tables = Tables(spark, tables_dir).load("tokenizer", "vectors")
    words = count_words_per_token(tables.sentences(), tables.tokenizer).select(
        "token_id", "top_word"
    )
    vocabulary = checkpoint(tables.vectors.lookup(words, col("token_id"), "embedding"))
    words = vocabulary.drop("embedding")
    neighbors = (
        find_all_neighbors(vocabulary)
        .join(words.toDF("token_id", "word"), "token_id")
        .join(words.toDF("neighbor_id", "neighbor_word"), "neighbor_id")
        .select("token_id", "word", "rank", "neighbor_id", "neighbor_word", "score")
    )
    return export_csv(neighbors, new_scratch_dir(spark, "neighbors"))


def embedding_neighbor_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the exact 5-nearest-neighbor graph of the finite, non-empty user-supplied embeddings.

    Only embeddings of the same dimension are compared.
    """
    is_valid = all_finite(col("embedding")) & (array_size("embedding") > 0)
    valid_df = Tables(spark, tables_dir).read("embeddings").filter(is_valid)
    neighbors = find_all_neighbors(valid_df.withColumnRenamed("vec_id", "token_id"))
    return neighbors.withColumnRenamed("token_id", "vec_id")


def word_similarity_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate the cosine similarity of word pairs with their ratings, per test suite."""
    tables = Tables(spark, tables_dir).load("tokenizer", "vectors")
    return similarity_by_suite(
        tables.read("word_probes"), tables.tokenizer, tables.vectors
    )


def word_analogy_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best-matching token and the expected word's rank for each analogy."""
    tables = Tables(spark, tables_dir).load("tokenizer", "vectors", "search")
    probes = tables.read("word_probes")
    return analogy_ranks(probes, tables.tokenizer, tables.vectors, tables.search)


def approx_nearest_to_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ``nearest_to_vector`` by scoring only a small subset of the embeddings."""
    tables = Tables(spark, tables_dir)
    queries = _get_valid_vector_requests(tables).filter(
        (col("k") >= 1) & ~is_zero(col("vector"))
    )
    neighbors = ApproximateSearch(tables.vectors).nearest(queries)
    return neighbors.withColumnRenamed("neighbor_id", "token_id")


def approx_token_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find five approximate neighbors per non-zero token vector, without scoring all pairs."""
    vectors = Tables(spark, tables_dir).vectors
    queries = _build_token_queries(vectors.table.filter(~is_zero(col("embedding"))))
    queries_excluding_self = queries.withColumn("excluded", array("token_id"))
    return (
        ApproximateSearch(vectors)
        .nearest(queries_excluding_self, skip_best=False)
        .dropna(subset="score")
    )


def cluster_token_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign tokens to 64 spherical k-means clusters, with cosine similarity to the centroid."""
    tables = Tables(spark, tables_dir)
    clustering = fit_spherical_kmeans(tables.vectors)
    return clustering.assign(tables.spread("token_vectors")).drop("embedding")


def _get_valid_vector_requests(tables: Tables) -> DataFrame:
    requests = tables.spread("neighbor_requests")
    queries = requests.select("request_id", col("query_vector").alias("vector"), "k")
    return queries.filter(is_valid_query(col("vector"), tables.vectors.width))


def _build_token_queries(token_vectors: DataFrame) -> DataFrame:
    return token_vectors.repartition(
        get_parallelism(token_vectors.sparkSession), "token_id"
    ).select(
        "token_id", col("embedding").alias("vector"), lit(NUM_NEIGHBORS).alias("k")
    )
