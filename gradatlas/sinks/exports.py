"""CSV and GeoJSON exports for consumers outside Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, lit, struct

from gradatlas.functions.text import named, normalise_line_breaks
from gradatlas.runtime.files import (
    make_sibling_temp_path,
    draft_folder,
    exists,
    is_directory,
    list_names,
    rename,
)
from gradatlas.sinks.tables import check_safe_to_overwrite

# RFC 4180: doubled quotes and CRLF. Nothing is trimmed, and null and '' are both an empty field.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\r\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer configured for the export CSV dialect."""
    # Spark writes each LF inside a value as the line separator, which would turn CRLF into CR CRLF.
    columns = [
        (
            normalise_line_breaks(named(name)).alias(name)
            if dtype == "string"
            else named(name)
        )
        for name, dtype in rows.dtypes
    ]
    return rows.select(*columns).write.format("csv").options(**WRITE_OPTIONS)


def validate_csv_name(path: str) -> str:
    """Return ``path`` if it ends in ``.csv``; otherwise raise ``ValueError``."""
    if not path.lower().endswith(".csv"):
        raise ValueError(f"the output name must end in .csv: {path}")
    return path


def validate_csv_target(spark: SparkSession, path: str) -> None:
    """Validate an output path for ``write_csv``, so that a job can fail fast."""
    check_safe_to_overwrite(spark, validate_csv_name(path))


def write_csv(rows: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write CSV part files, or one file with ``single_file``, overwriting any previous export.

    The single file is staged next to the target and renamed into place. If the target is a
    directory of part files, it is first moved to a hidden sibling path and kept there.
    """
    spark = rows.sparkSession
    validate_csv_target(spark, path)
    if not single_file:
        csv_writer(rows).mode("overwrite").save(path)
        return
    with draft_folder(spark, path) as staging_dir:
        csv_writer(rows.repartition(1)).save(staging_dir)
        (part_file,) = list_names(spark, staging_dir)
        if is_directory(spark, path):
            rename(spark, path, make_sibling_temp_path(spark, path, "replaced"))
        rename(spark, f"{staging_dir}/{part_file}", path)


def write_csv_parts_atomically(rows: DataFrame, path: str) -> None:
    """Publish CSV part files atomically, keeping any previous export at a hidden sibling path."""
    spark = rows.sparkSession
    validate_csv_target(spark, path)
    with draft_folder(spark, path) as staging_dir:
        csv_writer(rows).save(staging_dir)
        if exists(spark, path):
            rename(spark, path, make_sibling_temp_path(spark, path, "replaced"))
        rename(spark, staging_dir, path)


def write_geojson_points(
    points: DataFrame,
    path: str,
    coordinate_columns: Sequence[str] = ("longitude", "latitude"),
) -> None:
    """Write one GeoJSON point feature per line, with all non-coordinate columns as properties."""
    check_safe_to_overwrite(points.sparkSession, path)
    geometry = struct(
        lit("Point").alias("type"), array(*coordinate_columns).alias("coordinates")
    )
    properties = struct(
        *(name for name in points.columns if name not in coordinate_columns)
    )
    features = points.select(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        properties.alias("properties"),
    )
    features.write.mode("overwrite").option("ignoreNullFields", False).json(path)
