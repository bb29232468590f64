"""Streaming nearest-neighbor search and next-token prediction. Invalid inputs also get a response."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wordahead.functions.tokenizer import Tokenizer
from wordahead.models.feeds import Feed
from wordahead.models.generation import has_words, encode_prompt, with_token_text
from wordahead.models.network import Network
from wordahead.models.scoring import score
from wordahead.operators.embeddings import TokenVectors
from wordahead.operators.neighbors import NUM_NEIGHBORS, CosineSearch, is_valid_query
from wordahead.runtime import get_parallelism


def answer_requests(
    requests: DataFrame, vectors: TokenVectors, search: CosineSearch
) -> DataFrame:
    """Find the nearest neighbors of each request's token, or of its vector if the token is null.

    An invalid request produces a single row with status ``invalid``.
    """
    has_token = col("token_id").isNotNull()
    token_vector = col("embedding").cast("array<double>")
    queries = vectors.lookup(requests, col("token_id"), "embedding", "null").select(
        "request_id",
        when(has_token, token_vector).otherwise(col("query_vector")).alias("vector"),
        when(has_token, NUM_NEIGHBORS).otherwise(coalesce("k", lit(0))).alias("k"),
    )
    is_valid = is_valid_query(col("vector"), vectors.width) & (col("k") >= 1)
    valid_df = queries.filter(is_valid).repartition(
        get_parallelism(requests.sparkSession), "request_id"
    )
    neighbors_df = search.nearest(valid_df).withColumn("status", lit("ok"))
    invalid_df = queries.filter(~is_valid).select(
        "request_id", lit("invalid").alias("status")
    )
    return neighbors_df.unionByName(invalid_df, allowMissingColumns=True)


def answer_prompts(
    prompts: DataFrame, tokenizer: Tokenizer, network: Network, ranks: DataFrame
) -> DataFrame:
    """Predict the most likely next token for each prompt, or return nulls if it has no words."""
    is_valid = has_words(col("prompt"))
    # Score invalid prompts as empty strings so the stream is read once and needs no self-join.
    prompt_text = when(is_valid, col("prompt")).otherwise("")
    contexts = prompts.repartition(
        get_parallelism(prompts.sparkSession), "prompt_id"
    ).select(
        "prompt_id",
        is_valid.alias("answerable"),
        encode_prompt(prompt_text, tokenizer, network).alias("context"),
    )
    predictions = score(Feed(contexts), network, ["predicted", "probability"]).select(
        "prompt_id",
        when(col("answerable"), col("predicted")).alias("token_id"),
        when(col("answerable"), col("probability")).alias("probability"),
    )
    decoded_df = with_token_text(predictions, ranks)
    return decoded_df.select("prompt_id", "token_id", "token_text", "probability")
