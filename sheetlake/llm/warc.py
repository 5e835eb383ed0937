"""Read and write web pages as dictionary-compressed WARC files.

Executors stream the files through PyArrow, so the folder must be accessible from every executor: a shared
mount, HDFS or an object store. A file is renamed to its final path only once complete, and is read only if
it is listed in the manifest that Spark commits. Failed or retried tasks therefore add no extra records.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex, when

from sheetlake.functions.text import or_empty
from sheetlake.llm.tasks import map_rows
from sheetlake.llm.warc_format import (
    Capture,
    build_record,
    parse_record,
    read_frames,
    build_compressor,
)
from sheetlake.sources.scratch import ScratchSpace

_MANIFEST_SCHEMA = "file string, n_records bigint, record_bytes bigint, file_bytes bigint, dictionary_bytes bigint"
_RECORD_SCHEMA = """
    file string, offset bigint, record_id string, record_type string, page_id bigint, url string, refers_to bigint,
    refers_to_record string, payload_bytes bigint, payload_digest string, payload binary
"""


class ArchiveLayout(NamedTuple):
    """File size and compression settings.

    A file rolls over after `file_bytes` of uncompressed records. Its dictionary is trained on the first `sample_bytes`.
    """

    file_bytes: int = 2**29
    sample_bytes: int = 2**22
    dictionary_bytes: int = 2**16
    level: int = 3


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to WARC files in a new folder and return the manifest.

    Each row becomes one record with the UTF-8 HTML as its payload. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest ID is stored as a response, and the others
    as revisits that refer to it. A naive `captured_at` is treated as UTC.

    Null HTML becomes an empty payload, and a null or empty URL becomes about:blank. A null ID is omitted from
    the record and sorts lowest. Duplicate rows produce duplicate records, and rows tied on the largest ID are
    all responses. Pages are never truncated. Empty input produces no WARC files; other columns are ignored.
    """
    payload = or_empty("html").cast("binary")
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    content_hash = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    page = struct(col("page_id").cast("bigint").alias("page_id"), "url")
    hashed_df = pages_df.select(
        page.alias("page"), payload.alias("payload"), content_hash.alias("content")
    )
    page_bounds_df = hashed_df.groupBy("content").agg(
        F.min("page").alias("least"), F.max("page").alias("original")
    )
    duplicates_df = page_bounds_df.filter(
        "content IS NOT NULL AND NOT least.page_id <=> original.page_id"
    ).drop("least")

    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write_partition = partial(
        _write_files, folder, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}", layout
    )
    with ScratchSpace(pages_df.sparkSession) as scratch:
        is_original = col("page.page_id").eqNullSafe(col("original.page_id"))
        joined_df = hashed_df.join(scratch.keep(duplicates_df), "content", "left")
        records_df = joined_df.select(
            "page", "payload", when(~is_original, col("original")).alias("original")
        )
        map_rows(records_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(pages_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, record count, and uncompressed and compressed sizes."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder's manifest, returning one row per record with its frame's `file` and `offset`.

    Checksums and digests are verified, and a corrupt file fails the job. A revisit has a null `payload`, and
    its `refers_to` is the ID of the page that stores the payload.
    """
    manifest_df = read_manifest(spark, folder).select("file", "n_records")
    return map_rows(
        manifest_df.repartition(max(manifest_df.count(), 1)),
        partial(_read_files, folder),
        _RECORD_SCHEMA,
    )


def _write_files(
    folder: str, date: str, layout: ArchiveLayout, rows: Iterable[tuple]
) -> Iterator[tuple]:
    file_system, root = FileSystem.from_uri(folder)
    records = (
        build_record(Capture(**page), payload, date, original and Capture(**original))
        for page, payload, original in rows
    )
    while sample := list(_take(records, min(layout.sample_bytes, layout.file_bytes))):
        dictionary_frame, compressor = build_compressor(
            sample, layout.dictionary_bytes, layout.level
        )
        n_records = 0
        record_bytes = 0
        checksum = hashlib.sha1(dictionary_frame)
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            file.write(dictionary_frame)
            for record in _take(chain(sample, records), layout.file_bytes):
                frame = compressor.compress(record)
                file.write(frame)
                checksum.update(frame)
                n_records, record_bytes = n_records + 1, record_bytes + len(record)
            file_bytes = file.tell()
        # File names are content-addressed, so a retry can only overwrite a file with identical bytes.
        file_name = f"pages-{TaskContext.get().partitionId():05d}-{checksum.hexdigest()}.warc.zst"
        file_system.move(temp_path, f"{root}/{file_name}")
        yield file_name, n_records, record_bytes, file_bytes, len(dictionary_frame)


def _take(records: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    """Yield records up to and including the one that brings their total size to at least `n_bytes`."""
    for record in records:
        yield record
        n_bytes -= len(record)
        if n_bytes <= 0:
            return


def _read_files(folder: str, listed: Iterable[tuple]) -> Iterator[tuple]:
    file_system, root = FileSystem.from_uri(folder)
    for file_name, n_records in listed:
        n_read = 0
        with file_system.open_input_file(f"{root}/{file_name}") as file:
            for n_read, (offset, record) in enumerate(read_frames(file), 1):
                yield file_name, offset, *parse_record(record)
        if n_read != n_records:
            raise ValueError(f"{file_name} has {n_read} of its {n_records} records.")
