"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    left,
    lit,
    sha2,
    struct,
    transform,
    unhex,
)

from wordahead.runtime import SHUFFLE_CLEANUP_CONF_KEY, new_scratch_dir, session_setting


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256, for use as a join or grouping key."""
    return unhex(left(sha2(content, 256), lit(32)))


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a null-safe join key that sorts by id and distinguishes texts with the same id."""
    return struct(doc_id.alias("id"), F.hash(text).alias("variant"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` refers to it.

    Binary columns also need this, because each reference copies the bytes out of the row.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``temp_columns`` without name clashes."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_columns(
    df: DataFrame, new_columns: dict[str, Column] | None = None
) -> DataFrame:
    """Undo ``pack_columns``. Each new column replaces the one of the same name or is appended."""
    names, new_columns = df.schema["row"].dataType.names, new_columns or {}
    # Compute new columns in a separate select, or names in their lambdas would resolve to the
    # caller's columns first.
    prefixed_columns = (
        column.alias(f"added_{name}") for name, column in new_columns.items()
    )
    columns = {name.lower(): col("row").getField(name).alias(name) for name in names}
    columns |= {name.lower(): col(f"added_{name}").alias(name) for name in new_columns}
    return df.select("row", *prefixed_columns).select(*columns.values())


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    with session_setting(spark, SHUFFLE_CLEANUP_CONF_KEY, True):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory so that it survives executor loss."""
    return materialize_table(df, new_scratch_dir(df.sparkSession, name))
