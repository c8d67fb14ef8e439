"""Read and write indexed WARC archives.

Writing produces compressed archives and a Parquet index with the file, offset, length, URL and
digest of every record. Readers select index rows with ordinary filters and joins. Only those
records are fetched, in file order, with nearby byte ranges coalesced into one read.

Executors access the archives through PyArrow, so the folder must be on a file system that both
PyArrow and Spark can open: a shared mount, HDFS, S3 or GCS.
"""

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowgauge.llm.frames import join_as_struct, materialize
from flowgauge.llm.warc_format import Record, serialize_record, deserialize_record
from flowgauge.storage import make_folder, qualify_path

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, ("payload_bytes", pa.int64()), *_LOCATION_FIELDS]
)
_RECORDS_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])
_BATCH_SIZE = 256


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            yield from zip(*batch.slice(start, _BATCH_SIZE).to_pydict().values())


def _iter_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_SIZE)):
        yield pa.record_batch(list(zip(*chunk)), schema)


def _archives_uri(spark: SparkSession, folder: str) -> str:
    """Return the archive folder as a PyArrow-compatible URI."""
    return quote(qualify_path(spark, f"{folder}/archives"), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def _write_files(
    pages: Iterator[tuple], uri: str, date: str, level: int, file_bytes: int
) -> Iterator[tuple]:
    """Write pages to new files of about ``file_bytes`` each, and yield their index rows."""
    file_system, folder = FileSystem.from_uri(uri)
    for first_page in pages:
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with file_system.open_output_stream(
            f"{folder}/{name}", None, 1 << 20
        ) as archive:
            for *fields, size, original_url in chain([first_page], pages):
                record = Record(*fields)
                length = archive.write(
                    serialize_record(record, size, original_url, date, level)
                )
                yield *record[: len(_METADATA_FIELDS)], size, name, offset, length
                offset += length
                if offset >= file_bytes:
                    break


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page to each capture that can be stored as a revisit.

    Duplicates are detected from digests alone. The result is then joined back to the payloads by
    page, so copies of a common payload do not cause partition skew.
    """
    eligible = captures.where(col("payload_bytes") >= min_revisit_bytes)
    digests = materialize(eligible.select("payload_digest", "page_id", "url"))
    lowest_id_page = F.min(when(isnotnull("page_id"), struct("page_id", "url")))
    originals = (
        digests.groupBy("payload_digest")
        .agg(lowest_id_page.alias("original"), count("*").alias("n_captures"))
        .where("n_captures > 1 AND original IS NOT NULL")
    )
    join_key = struct("page_id", "payload_digest")
    revisits = (
        digests.join(originals.hint("rebalance"), "payload_digest")
        .where("NOT page_id <=> original.page_id")
        .select(join_key.alias("key"), "original")
    )
    joined, struct_column = join_as_struct(
        captures, join_key, materialize(revisits.distinct()), "left"
    )
    return joined.withColumn("original", col(struct_column)["original"])


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: dt.datetime | None = None,
    compression_level: int = 4,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive each row's ``page_id``, ``url`` and ``html`` in a new ``folder``; return the index.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a ``response`` and
    the others become ``revisit`` records that refer to it. Rows that tie for that id are all
    responses, and a page with a null id is never the target of a revisit. Duplicate rows produce
    duplicate records. A null or empty URL is archived as ``about:blank`` and read back as null.
    Other columns are ignored. Long pages are never truncated, and empty input gives an empty index.

    Each task attempt writes its own files, and Spark commits the index. The index therefore lists
    exactly the valid files; a failed attempt may leave orphan files behind.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sha2(payload, 256).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    is_response = isnull("original")
    records = _with_originals(captures, min_revisit_bytes).select(
        "page_id",
        "url",
        when(is_response, "response").otherwise("revisit").alias("record_type"),
        "payload_digest",
        col("original.page_id").alias("refers_to"),
        when(is_response, col("payload")).alias("payload"),
        "payload_bytes",
        col("original.url").alias("original_url"),
    )
    date = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    write = partial(
        _write_files,
        uri=_archives_uri(spark, folder),
        date=f"{date:%Y-%m-%dT%H:%M:%SZ}",
        level=compression_level,
        file_bytes=file_bytes,
    )
    make_folder(spark, f"{folder}/archives")
    index = records.mapInArrow(
        lambda batches: _iter_batches(write(_iter_rows(batches)), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with its metadata, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in a single read.

    Each gap within a group is at most ``max_gap`` bytes, and a group spans at most ``max_bytes``
    unless it contains only one range.
    """
    group = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _read_files(
    locations: Iterator[tuple], uri: str, max_gap: int, max_bytes: int
) -> Iterator[Record]:
    file_system, folder = FileSystem.from_uri(uri)
    for name, file_locations in groupby(locations, key=itemgetter(0)):
        ranges = ((offset, offset + length) for _, offset, length in file_locations)
        with file_system.open_input_file(f"{folder}/{name}") as archive:
            for group in coalesce_ranges(ranges, max_gap, max_bytes):
                base = group[0][0]
                data = memoryview(archive.read_at(group[-1][1] - base, base))
                yield from (
                    deserialize_record(data[start - base : end - base])
                    for start, end in group
                )


def read_records(
    index_rows: DataFrame,
    folder: str,
    max_gap: int = 1 << 18,
    max_read_bytes: int = 1 << 23,
) -> DataFrame:
    """Read and parse one archived record for each of the given index rows.

    A revisit has a null ``payload``; see :func:`resolve_revisits`. A corrupt record fails the job.
    """
    read = partial(
        _read_files,
        uri=_archives_uri(index_rows.sparkSession, folder),
        max_gap=max_gap,
        max_bytes=max_read_bytes,
    )
    # Index rows are far smaller than their records, so Spark must not coalesce partitions by size.
    n_partitions = int(index_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ["file", "offset"]
    locations = index_rows.select(*sort_keys, "length").repartitionByRange(
        n_partitions, *sort_keys
    )
    return locations.sortWithinPartitions(sort_keys).mapInArrow(
        lambda batches: _iter_batches(read(_iter_rows(batches)), _RECORDS_SCHEMA),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate ``columns`` in each revisit from the response that it refers to.

    The columns can be the ``payload`` or, more cheaply, values derived from it. They are null for a
    revisit whose response is not in ``records``.
    """
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    lookup = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", *columns
    )
    join_keys = ["refers_to", "payload_digest"]
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    resolved = revisits.join(
        lookup.dropDuplicates(join_keys).hint("rebalance"), join_keys, "left"
    )
    return responses.unionByName(resolved)
