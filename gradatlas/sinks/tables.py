"""Write plain Parquet tables with overwrite safety checks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from gradatlas.functions.text import named
from gradatlas.runtime.files import exists, list_names

# Force static overwrite regardless of the session config, so that no stale partitions remain.
STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}


def write_table(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = True,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    With ``order_by``, rows are globally sorted across the part files in file name order.
    """
    spark = rows.sparkSession
    check_safe_to_overwrite(
        spark, path, ("part-", *(f"{name}=" for name in partition_by))
    )
    # Break ties by input partition ID, so that equal keys can be sorted by different tasks.
    sorted_df = rows.orderBy(*order_by, spark_partition_id()) if order_by else rows
    writer = sorted_df.write.mode("overwrite" if replace else "errorifexists").options(
        **STATIC_OVERWRITE_OPTIONS
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    written_df = spark.read.schema(rows.schema).parquet(path)
    return written_df.select(*map(named, rows.columns)) if partition_by else written_df


def check_safe_to_overwrite(
    spark: SparkSession, folder: str, prefix: str | tuple[str, ...] = "part-"
) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything but a previous write's output."""
    unexpected_names = [
        name for name in list_names(spark, folder) if not name.startswith(prefix)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unexpected_names[0]}"
        )


def fail_if_exists(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileExistsError`` if any of ``paths`` exists, so that a job can fail fast."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(
            f"{existing_paths[0]} exists and is not replaced unless forced"
        )
