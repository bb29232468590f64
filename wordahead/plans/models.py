"""Jobs that validate, save and export the stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, url_decode, url_encode

from wordahead.models.generation import with_token_text
from wordahead.runtime import new_scratch_dir
from wordahead.sources.model_store import (
    describe_models,
    extract_embedding_layer,
    save_models,
    describe_valid_models,
)
from wordahead.plans.tables import Tables


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stored model's kind, dimensions and validation status."""
    return describe_models(Tables(spark, tables_dir).read("model_weights"))


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each valid model to its own directory, overwrite it with a second save and reload it."""
    weights = Tables(spark, tables_dir).read("model_weights")
    models_dir = new_scratch_dir(spark, "models")
    save_models(weights, models_dir)
    dim_names = ("embedding_dim", "hidden_size")
    restored = weights.filter(lit(False)).withColumns(dict.fromkeys(dim_names, lit(0)))
    for model_dir in save_models(weights, models_dir).values():
        saved = model_dir.saved()
        dim_columns = {
            dim: lit(saved.details["architecture"][dim]) for dim in dim_names
        }
        restored = restored.unionByName(
            model_dir.read("weights", [saved]).withColumns(dim_columns)
        )
    return restored


def embedding_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each valid token model's embedding layer and return it with decoded token text."""
    tables = Tables(spark, tables_dir)
    weights = tables.read("model_weights")
    output_path = new_scratch_dir(spark, "token-vectors")
    token_models = describe_valid_models(weights).filter(col("kind") == "token")
    vectors = extract_embedding_layer(weights).join(
        token_models, "model_name", "left_semi"
    )
    # The prefix and URL encoding make any model name a safe partition value, even an empty one.
    encoded_df = vectors.withColumn(
        "model_name", concat(lit("~"), url_encode("model_name"))
    )
    encoded_df.write.partitionBy("model_name").parquet(output_path)
    exported_df = spark.read.schema(encoded_df.schema).parquet(output_path)
    decoded_name = url_decode(substr("model_name", lit(2))).alias("model_name")
    return with_token_text(exported_df, tables.read("bpe_ranks")).select(
        decoded_name, "token_id", "token_text", "embedding"
    )
