"""Backfill a streaming job by replaying a stored table in row arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wordahead.functions.vectors import integer_divide
from wordahead.runtime import new_scratch_dir
from wordahead.sources.filesystem import Location

DEFAULT_NUM_DELIVERIES = 2


def assign_delivery_number(df: DataFrame, num_deliveries: int) -> Column:
    """Bucket each Parquet file's rows into ``num_deliveries`` contiguous ranges by row index."""
    row_index = col("_metadata.row_index")
    max_rows_per_file = 1 + (df.agg(F.max(row_index)).first()[0] or 0)
    return integer_divide(row_index * num_deliveries, max_rows_per_file)


def replay_as_stream(
    df: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Copy a table's rows, unchanged, into a watched directory, one delivery at a time.

    After each delivery, yield a stream over that directory for a job to start or restart from.
    """
    spark = df.sparkSession
    staging_dir = Location(spark, new_scratch_dir(spark, "staged"))
    watched_dir = Location(spark, new_scratch_dir(spark, "watched"))
    bucketed_df = df.withColumn("delivery", assign_delivery_number(df, num_deliveries))
    bucketed_df.write.partitionBy("delivery").parquet(str(staging_dir))
    watched_dir.make_folder()
    for delivery in range(num_deliveries):
        partition_dir = staging_dir / f"delivery={delivery}"
        if partition_dir.exists():
            partition_dir.move_to(watched_dir / f"delivery-{delivery}")
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        yield reader.parquet(str(watched_dir))
