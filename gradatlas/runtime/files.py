"""File utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding hidden and marker files; empty if ``folder`` is missing."""
    return list(get_file_sizes(spark, folder))


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each entry listed by ``list_names``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return {}
    entries = (
        (status.getPath().getName(), status.getLen())
        for status in fs.listStatus(hadoop_path)
    )
    return {
        name: size for name, size in sorted(entries) if not name.startswith((".", "_"))
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file, failing if it already exists."""
    parent_dir = path.rpartition("/")[0]
    fs, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{parent_dir}/.draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was created by another writer")


def make_sibling_temp_path(spark: SparkSession, path: str, label: str) -> str:
    """Return a unique hidden sibling of ``path``, so that both are on the same file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parent_dir, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    return f"{parent_dir}/.{name}.{label}-{uuid4().hex}"


@contextmanager
def draft_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory path next to ``path`` and delete it on exit."""
    fs, staging_dir = resolve_hadoop_path(
        spark, make_sibling_temp_path(spark, path, "draft")
    )
    try:
        yield staging_dir.toString()
    finally:
        fs.delete(staging_dir, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory in a single operation, overwriting any file at ``target``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, _ = resolve_hadoop_path(spark, target)
    source_path, target_path = (
        fs.makeQualified(hadoop.Path(path)) for path in (source, target)
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source_path, target_path, options)
