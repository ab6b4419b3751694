"""Helpers that nest input columns in a struct to avoid name collisions with temporary columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the given temporary columns."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``result_columns``, replacing any of the same name."""
    passthrough_names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    )
    columns = {name: col("row")[name] for name in passthrough_names} | result_columns
    return df.select(*(column.alias(name) for name, column in columns.items()))


def row_hash() -> Column:
    """Hash the ``row`` struct, regardless of its field types, for deterministic tie-breaking."""
    return xxhash64(col("row").cast("string"))
