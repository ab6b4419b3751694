"""Input table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gradatlas.columns import PUBLISHED_COLUMNS


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


_LOCATION_COLUMNS = ("name", "street", "city", "zip", "stfip", "lat", "lon")

# IDs, counts and coordinates are strings to preserve leading and trailing zeros.
SCHEMAS = {
    "release_rows": _string_columns_ddl("vintage", *PUBLISHED_COLUMNS)
    + ", loaded_at timestamp",
    "release_files": "file_id bigint, url string, fetched_at timestamp, content binary",
    "listing_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "lookup_files": "file_id bigint, kind string, content string",
    "crosswalk": _string_columns_ddl(
        "opeid", "ipedsmatch", "source", "instname", "city", "stfip", "zip", "successor"
    ),
    "school_locations": _string_columns_ddl("unitid", *_LOCATION_COLUMNS),
    "crosswalk_editions": "opeid string, edition int, "
    + _string_columns_ddl("ipedsmatch", "source"),
    "location_editions": "unitid string, edition int, "
    + _string_columns_ddl("name", "stfip", "lat", "lon"),
    "address_editions": "unitid string, edition int, "
    + _string_columns_ddl(*_LOCATION_COLUMNS),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
