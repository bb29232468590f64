"""Helpers that export a DataFrame to a new directory and read it back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType

# Spark's defaults would trim whitespace, convert empty strings to null, drop NUL characters and
# split records on a bare CR. The null marker contains a space, so it cannot collide with a word.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": "(no value)",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory as CSV, serializing arrays as JSON, and read it back."""
    array_types = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    }
    serialized_df = df.withColumns({name: to_json(name) for name in array_types})
    serialized_df.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)
    reader = df.sparkSession.read.schema(serialized_df.schema)
    csv_df = reader.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)
    return csv_df.withColumns(
        {name: from_json(name, dtype) for name, dtype in array_types.items()}
    )
