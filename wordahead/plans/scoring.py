"""Batch inference and evaluation jobs that run the stored models on examples and prompts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    row_number,
)

from wordahead.functions.vectors import cosine
from wordahead.models import generation
from wordahead.models.feeds import Feed
from wordahead.models.scoring import compare_losses, score, repartition_by_context
from wordahead.operators.windows import (
    filter_sentences,
    explode_sliding_windows,
    build_token_windows,
)
from wordahead.runtime import create_empty_df
from wordahead.sources.model_store import load_network_groups
from wordahead.plans.tables import Tables


def score_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the vector model's prediction and loss for each deduplicated book example."""
    tables = Tables(spark, tables_dir).load(
        "tokenizer", "vectors.matrix", "vector_model"
    )
    sentences = filter_sentences(tables.read("book_lines")).drop("sent_at").distinct()
    windows = repartition_by_context(build_token_windows(sentences, tables.tokenizer))
    feed = Feed.through(tables.vectors, windows)
    return score(feed, tables.vector_model, ["prediction", "loss"]).drop("target")


def score_token_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the token model's prediction and loss for each window of ``token_sentences``."""
    tables = Tables(spark, tables_dir)
    windows = tables.spread(
        "token_sentences",
        explode_sliding_windows(tables.token_model_sentences(), "tokens"),
    )
    return score(
        Feed(windows), tables.token_model, ["predicted", "probability", "loss"]
    )


def layer_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the token model's per-layer outputs for each full sentence."""
    tables = Tables(spark, tables_dir)
    sentences = tables.token_model_sentences().select(
        "sentence_id",
        array_size("tokens").alias("time_steps"),
        col("tokens").alias("context"),
    )
    feed = Feed(
        tables.spread("token_sentences", sentences.filter(col("time_steps") > 0))
    )
    return score(
        feed, tables.token_model, ["embedded", "hidden", "probability"]
    ).select(
        "sentence_id",
        "time_steps",
        "embedded",
        "hidden",
        lit(tables.token_model.architecture.output_size).alias("output_size"),
        col("probability").alias("top_probability"),
    )


def evaluate_token_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the token model's mean loss, perplexity and top-1/top-5 hit counts per book."""
    tables = Tables(spark, tables_dir).load("tokenizer", "token_model")
    network = tables.token_model
    sentences = tables.sentences().drop("line_no")
    windows = build_token_windows(
        sentences, tables.tokenizer, vocab_size=network.architecture.vocab_size
    )
    feed = Feed(repartition_by_context(windows.drop("pos")))
    return (
        score(feed, network, ["loss", "target_rank"])
        .groupBy("book_id")
        .agg(
            count("*").alias("windows"),
            avg("loss").alias("mean_loss"),
            exp(avg("loss")).alias("perplexity"),
            count_if(col("target_rank") == 1).alias("top1_hits"),
            count_if(col("target_rank") <= 5).alias("top5_hits"),
        )
    )


def rank_true_next_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the true next token among all tokens by cosine similarity to the predicted vector."""
    tables = Tables(spark, tables_dir).load("vectors.matrix", "vector_model", "search")
    predictions = score(
        tables.vector_model_examples(), tables.vector_model, ["prediction"]
    )
    queries = tables.vectors.lookup(predictions, col("target"), "label").select(
        "sentence_id",
        "pos",
        "target",
        cosine(col("prediction"), col("label")).alias("target_score"),
        col("prediction").alias("vector"),
    )
    ranks = tables.search.rank_targets(queries)
    return ranks.select("sentence_id", "pos", "target", "target_rank", "target_score")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the valid vector models by loss on the same examples, alongside a constant baseline."""
    tables = Tables(spark, tables_dir)
    feed = tables.vector_model_examples()
    model_filter = (col("kind") == "vector") & (
        col("embedding_dim") == tables.vectors.width
    )
    losses = create_empty_df(
        spark,
        "model_name string, examples long, mean_loss double, constant_loss double",
    )
    for networks in load_network_groups(tables.read("model_weights"), model_filter):
        losses = losses.unionByName(compare_losses(feed, networks))
    # All models have the same example count, so this is a single partition with one row per model.
    rank_window = Window.partitionBy("examples").orderBy(
        F.round("mean_loss", 9), "model_name"
    )
    return losses.withColumn("rank", row_number().over(rank_window))


def predict_next_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the token model's five most probable next tokens for each prompt."""
    tables = Tables(spark, tables_dir).load("tokenizer", "token_model")
    predictions = generation.predict_top_tokens(
        tables.contexts(tables.token_model), tables.token_model
    )
    return generation.with_token_text(
        predictions, tables.tokenizer.broadcast_ranks
    ).select("prompt_id", "rank", "token_id", "token_text", "probability")


def decode_next_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five nearest tokens to the vector model's prediction for each prompt."""
    tables = Tables(spark, tables_dir).load(
        "tokenizer", "vectors.matrix", "vector_model", "search"
    )
    network = tables.vector_model
    predictions = generation.predict_nearest_tokens(
        tables.contexts(network), network, tables.vectors, tables.search
    )
    return generation.with_token_text(
        predictions, tables.tokenizer.broadcast_ranks
    ).select("prompt_id", "rank", "token_id", "token_text", "score")


def generate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate five words per prompt by greedy decoding with the token model."""
    tables = Tables(spark, tables_dir).load("tokenizer", "token_model")
    network = tables.token_model
    tokens = col("choices.token_id")
    log_probability = aggregate("choices.score", lit(0.0), lambda acc, p: acc + log(p))
    return generation.generate_by_probability(tables.contexts(network), network).select(
        "prompt_id",
        tokens.alias("tokens"),
        tables.tokenizer.spell(tokens).alias("continuation"),
        log_probability.alias("log_probability"),
    )


def generate_by_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate five words per prompt, choosing the token nearest to each predicted vector."""
    tables = Tables(spark, tables_dir).load(
        "tokenizer", "vectors.matrix", "vector_model", "search"
    )
    network = tables.vector_model
    steps = generation.generate_by_similarity(
        tables.contexts(network), network, tables.vectors, tables.search
    )
    return generation.with_token_text(steps, tables.tokenizer.broadcast_ranks).select(
        "prompt_id", "step", "token_id", "token_text", "score"
    )
