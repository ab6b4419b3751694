"""Read CSV files from a ``content`` column of gzip bytes, text or ``make_file_reference`` structs.

Spark has no function to decompress or split such a value, and its CSV reader cannot report why a
file is invalid without failing, so files are parsed on the executors with the standard library.
Each file is streamed and emitted in small batches, so memory use does not depend on file size.
"""

import csv
import gzip
import hashlib
import io
import re
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from gradatlas.runtime.sizing import repartition_for_parallelism

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_PER_BATCH = 10_000

_FIELDS_PER_BATCH = 1_000_000
_READ_BUFFER_BYTES = 1 << 20

_VALIDATION_DDL = (
    "status string, header array<string>, row_count bigint, ragged_count bigint, digest string,"
    " dialect string, stored_bytes bigint"
)
_VALIDATION_ARROW_TYPE = pa.struct(
    [
        ("status", pa.string()),
        ("header", pa.list_(pa.string())),
        ("row_count", pa.int64()),
        ("ragged_count", pa.int64()),
        ("digest", pa.string()),
        ("dialect", pa.string()),
        ("stored_bytes", pa.int64()),
    ]
)

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_WELL_FORMED_LINE_PATTERN = re.compile(
    rf'(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^",]*+),)*+(?:{_OPEN_QUOTED_FIELD_PATTERN}"?|[^",]*+)\n?'
)


def make_file_reference(path: Column, gzipped: Column | bool) -> Column:
    """Build a ``content`` column that references a file of any size for a task to stream later.

    The path must be readable through PyArrow on every executor: a shared mount, HDFS or an object
    store.
    """
    return struct(path.alias("path"), lit(gzipped).alias("gzipped")).alias("content")


def with_validation_results(
    files_df: DataFrame, digest: bool = False, dialect: bool = False
) -> DataFrame:
    """Validate each file's ``content`` in a single full pass and add the results as columns.

    ``status`` is the first match among ``no_content``, ``bad_gzip``, ``bad_encoding``,
    ``no_header``, ``repeated_column``, ``ragged`` and ``ok``. The last two also populate ``header``
    (ASCII-lowercased), ``row_count`` and ``ragged_count`` (records with too few or too many
    fields), plus, if requested, ``digest`` (SHA-256 of the decompressed bytes) and ``dialect``.

    ``dialect`` is ``lines`` if each record is one line, ``multiline`` if there are quoted line
    breaks, and ``irregular`` if Spark's CSV reader might parse the records differently. Requesting
    it also adds the file size as ``stored_bytes``.
    """
    validate_file = partial(
        check_file, gzipped=_is_gzipped(files_df), digest=digest, dialect=dialect
    )

    def validate_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [validate_file(content.as_py()) for content in contents],
            _VALIDATION_ARROW_TYPE,
        )

    # Marked nondeterministic so that a later filter does not make Spark read each file twice.
    validate_udf = arrow_udf(validate_batch, _VALIDATION_DDL).asNondeterministic()
    validated_df = repartition_for_parallelism(files_df).withColumn(
        "_check", validate_udf(_payload(files_df))
    )
    excluded = () if dialect else ("dialect", "stored_bytes")
    result_columns = (
        f"_check.{field.name}"
        for field in _VALIDATION_ARROW_TYPE
        if field.name not in excluded
    )
    return validated_df.select(*files_df.columns, *result_columns)


def read_records(files_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse files validated as ``ok`` into one row per record, keeping the file metadata columns.

    ``columns`` maps lowercase header names to output names. All values are strings: an empty field
    is ``''``, and only columns missing from the file are null.
    """
    gzipped = _is_gzipped(files_df)
    metadata_schema = files_df.drop("content").schema
    schema = StructType(
        [
            *metadata_schema,
            *(StructField(name, StringType()) for name in columns.values()),
        ]
    )
    source_columns = list(columns)
    metadata_columns = metadata_schema.names
    output_columns = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                for size, fields in _iter_field_batches(
                    content.as_py(), gzipped, source_columns
                ):
                    metadata = [
                        pa.repeat(batch[name][index], size) for name in metadata_columns
                    ]
                    yield pa.record_batch([*metadata, *fields], names=output_columns)

    return files_df.withColumn("content", _payload(files_df)).mapInArrow(
        parse_batches, schema
    )


def check_file(
    content: bytes | dict | None,
    gzipped: bool,
    digest: bool = False,
    dialect: bool = False,
) -> dict:
    """Validate one file. See ``with_validation_results`` for the returned fields."""
    raw_stream, decompressed = _open(content, gzipped)
    hasher = hashlib.sha256()
    sniffer = _DialectSniffer() if dialect else None
    with raw_stream:
        stored_bytes = raw_stream.seek(0, io.SEEK_END)
        raw_stream.seek(0)
        if not raw_stream.peek(1):
            return {"status": "no_content"}
        try:
            source = _TeeStream(decompressed, hasher.update) if digest else decompressed
            header, width_counts = _count_record_widths(source, sniffer)
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return {"status": "bad_gzip"}
        except UnicodeDecodeError:
            return {"status": "bad_encoding"}
    if not header:
        return {"status": "no_header"}
    if len(set(header)) < len(header):
        return {"status": "repeated_column"}
    ragged_count = width_counts.total() - width_counts[len(header)]
    return {
        "status": "ragged" if ragged_count else "ok",
        "header": header,
        "row_count": width_counts.total(),
        "ragged_count": ragged_count,
        "digest": hasher.hexdigest() if digest else None,
        "dialect": sniffer.dialect if sniffer else None,
        "stored_bytes": stored_bytes,
    }


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))


class _TeeStream(io.BufferedIOBase):
    """A stream wrapper that passes every chunk it reads to ``callback``."""

    def __init__(self, source: BinaryIO, callback: Callable[[bytes], None]):
        self._source, self._listener = source, callback

    def readable(self) -> bool:
        return True

    def read1(self, size: int = -1) -> bytes:
        data = self._source.read1(size)
        self._listener(data)
        return data


class _DialectSniffer:
    """Detects the CSV ``dialect`` while streaming a file's lines."""

    dialect = "irregular"

    def lines(self, text: io.TextIOWrapper) -> Iterator[str]:
        in_quotes = multiline = irregular = False
        for line_index, line in enumerate(text):
            yield line
            if not line_index:
                line = line.removeprefix("\N{BYTE ORDER MARK}")
                irregular = line == "\n"
            # Spark skips whitespace-only lines, treats NUL as a comment character, and may drop
            # a BOM that appears later in the file.
            is_blank = line[:1] <= " " and line != "\n" and max(line, default="") <= " "
            irregular |= (
                is_blank
                and not in_quotes
                or "\0" in line
                or "\N{BYTE ORDER MARK}" in line
            )
            if '"' in line:
                irregular |= not _WELL_FORMED_LINE_PATTERN.fullmatch(
                    '"' + line if in_quotes else line
                )
                in_quotes ^= line.count('"') % 2 == 1
                multiline |= in_quotes
        # In multiline mode, Spark assumes that the whole file uses the first line ending it finds.
        if not irregular and not (multiline and text.newlines not in ("\n", "\r\n")):
            self.dialect = "multiline" if multiline else "lines"


def _is_gzipped(files_df: DataFrame) -> bool:
    return isinstance(files_df.schema["content"].dataType, BinaryType)


def _payload(files_df: DataFrame) -> Column:
    is_text = isinstance(files_df.schema["content"].dataType, StringType)
    return col("content").cast("binary") if is_text else col("content")


def _open(
    content: bytes | dict | None, gzipped: bool
) -> tuple[io.BufferedReader, BinaryIO]:
    """Return a file's raw and decompressed streams. The caller must close the raw stream."""
    if isinstance(content, dict):
        file_system, path = resolve_arrow_path(content["path"])
        raw_stream = io.BufferedReader(
            file_system.open_input_file(path), _READ_BUFFER_BYTES
        )
        gzipped = content["gzipped"]
    else:
        raw_stream = io.BufferedReader(io.BytesIO(content or b""))
    return raw_stream, gzip.open(raw_stream) if gzipped else raw_stream


def _count_record_widths(
    stream: BinaryIO, sniffer: _DialectSniffer | None
) -> tuple[list[str], Counter]:
    """Return a file's header and its record counts by number of fields."""
    text = io.TextIOWrapper(stream, encoding="utf-8")
    try:
        header, records = _parse_csv(sniffer.lines(text) if sniffer else text)
        return header, Counter(map(len, records))
    except UnicodeDecodeError:
        # Drain the stream: gzip corruption takes precedence, but only surfaces at the end.
        while stream.read1(_READ_BUFFER_BYTES):
            pass
        raise


def _parse_csv(text: Iterator[str]) -> tuple[list[str], Iterator[list[str]]]:
    """Return the lowercased header and a record iterator, skipping the BOM and empty lines."""
    csv.field_size_limit(sys.maxsize)
    lines = chain([next(text, "").removeprefix("\N{BYTE ORDER MARK}")], text)
    records = filter(None, csv.reader(lines))
    return [name.encode().lower().decode() for name in next(records, [])], records


def _iter_field_batches(
    content: bytes | dict, gzipped: bool, columns: list[str]
) -> Iterator[tuple[int, list[pa.Array]]]:
    raw_stream, decompressed = _open(content, gzipped)
    with raw_stream:
        header, records = _parse_csv(io.TextIOWrapper(decompressed, encoding="utf-8"))
        batch_size = min(
            RECORDS_PER_BATCH, _FIELDS_PER_BATCH // max(len(header), len(columns)) + 1
        )
        while batch := list(islice(records, batch_size)):
            values = dict(zip(header, zip(*batch)))
            nulls = pa.nulls(len(batch), pa.string())
            fields = [
                pa.array(values[c], pa.string()) if c in values else nulls
                for c in columns
            ]
            yield len(batch), fields
