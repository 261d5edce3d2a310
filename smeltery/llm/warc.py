"""Read and write folders of Zstandard-compressed web archives (`*.warc.zst`).

Each task streams whole files, one record at a time, so memory use does not depend on file size.
Files are opened through pyarrow, so the folder must be on a shared mount, HDFS or an object store.
"""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import Literal
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    sha2,
    substring,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.llm.frames import with_summary
from smeltery.llm.tasks import map_batches
from smeltery.llm.warc_format import (
    WarcError,
    build_dictionary_frame,
    format_record,
    parse_record,
    read_frames,
)
from smeltery.operators.skew import join_summary
from smeltery.storage.folders import Folder
from smeltery.storage.scratch import materialize

# WARC extension fields for a record's page id and, in a revisit, the id of the original page.
PAGE_FIELD = "Page-ID"
REVISITED_PAGE_FIELD = "Refers-To-Page-ID"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
# The dictionary only affects compression. It is trained on a sample of truncated pages.
_DICTIONARY_BYTES = 64 << 10
_DICTIONARY_PAGES = 1_000
_DICTIONARY_PAGE_BYTES = 4 << 10


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one WARC record per row to a new or empty folder, and return the record count.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id is written as a response, and the others as revisits
    that refer to it. A file is renamed to its final path only once it is complete, so task retries
    do not create duplicates.

    Null HTML becomes an empty payload and long HTML is not truncated. A null URL becomes
    about:blank, and spaces, control characters and non-ASCII in URLs and ids are percent-encoded.
    Null ids sort last. Duplicate rows produce duplicate records, and all rows that tie for the
    smallest id are responses. Empty input produces a folder without archives. Other columns are
    ignored.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    payload = coalesce(col(html_column).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col(id_column).alias("id"),
        col(url_column).cast("binary").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    date = captured_at.replace(tzinfo=captured_at.tzinfo or UTC).astimezone(UTC)
    as_record = partial(_page_to_record, f"{date:%Y-%m-%dT%H:%M:%SZ}")
    dictionary = _train_dictionary(hashed_pages, as_record)
    # The join key includes the id, so duplicates of one payload do not skew a single task.
    revisits = _find_revisits(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
    )
    records = join_summary(hashed_pages, revisits, ["id", "digest"], "left")
    write_partition = partial(_write_archive, folder.path, dictionary, level, as_record)
    (record_count,) = (
        map_batches(records, write_partition, "records long")
        .agg(F.sum("records"))
        .first()
    )
    folder.mark("_SUCCESS")
    return record_count or 0


def read_warc(
    spark: SparkSession,
    path: str,
    on_error: Literal["raise", "report"] = "raise",
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read an archive, or all archives in a folder, into a DataFrame with `RECORD_SCHEMA`.

    `fields` holds the WARC header with lowercased names. The `payload` of an HTTP message is its
    raw body. For a revisit it is null, and `payload_bytes` comes from the HTTP header.

    Every frame must decode to exactly one record with a supported version, all mandatory fields,
    and a matching length and digests. Otherwise the job fails or, with "report", the record becomes
    a row with only `file`, `offset` and `error` set. The result is empty if there are no archives.
    """
    if on_error not in ("raise", "report"):
        raise ValueError(f"on_error must be 'raise' or 'report', not {on_error!r}")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    read_partition = partial(_read_archives, on_error == "report", max_record_bytes)
    return map_batches(
        reader.load(path).select("path"),
        read_partition,
        from_arrow_schema(RECORD_SCHEMA).toDDL(),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit from `read_warc` with the payload of its original response, if present."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    original_id = try_element_at("fields", lit("warc-refers-to")).alias("original")
    revisits = records.where(is_revisit).drop("payload").select("*", original_id)
    responses = records.where("record_type = 'response'").select("record_id", "payload")
    originals = responses.toDF("original", "payload").dropDuplicates(["original"])
    resolved = join_summary(revisits, originals, ["original"], "left").drop("original")
    return records.where(~is_revisit).unionByName(resolved)


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return the `id` and `digest` of each duplicate page, with the canonical id as `original`."""
    digests = materialize(pages.select("id", "digest"), "digests")
    digest_groups = digests.groupBy(col("digest").alias("key")).agg(
        F.min("id").alias("original"), F.count("*").alias("pages")
    )
    with_original = with_summary(
        digests, col("digest"), digest_groups.where("pages > 1").drop("pages")
    )
    duplicates = with_original.where("original IS NOT NULL AND NOT id <=> original")
    return materialize(duplicates.distinct(), "revisits")


def _page_to_record(date: str, page: dict) -> bytes:
    def build_record_id(page_id: object) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"

    original_id = page.get("original")
    digest = page["digest"]
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": build_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_field_value(page["url"]) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: _encode_field_value(page["id"]),
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if original_id is None:
        return format_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original_id),
        REVISITED_PAGE_FIELD: _encode_field_value(original_id),
    }
    return format_record(fields | revisit_fields, http_header)


def _encode_field_value(value: object) -> str | None:
    if value is None:
        return None
    return quote(value if isinstance(value, bytes) else str(value), safe=punctuation)


def _train_dictionary(
    pages: DataFrame, as_record: Callable[[dict], bytes]
) -> bytes | None:
    """Train a Zstandard dictionary on a sample of pages.

    Returns None if there is too little training data; the archives then have no dictionary.
    """
    fraction = min(1.0, _DICTIONARY_PAGES / max(pages.count(), 1))
    truncated = pages.withColumn(
        "payload", substring("payload", 1, _DICTIONARY_PAGE_BYTES)
    )
    sample = (
        truncated.sample(fraction, seed=0)
        .limit(2 * _DICTIONARY_PAGES)
        .toArrow()
        .to_pylist()
    )
    try:
        records = [as_record(page) for page in sample]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _write_archive(
    folder: str,
    dictionary: bytes | None,
    level: int,
    as_record: Callable[[dict], bytes],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_system, root = _resolve_file_system(folder)
    task = TaskContext.get()
    target_path = f"{root}/part-{task.partitionId():05d}.warc.zst"
    temp_path = f"{root}/.attempt-{task.taskAttemptId()}"
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    file_system.create_dir(root)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        if dictionary:
            archive.write(build_dictionary_frame(dictionary))
        for count, page in enumerate(chain([first_page], pages), start=1):
            archive.write(compressor.compress(as_record(page)))
    if file_system.get_file_info(target_path).is_file:
        file_system.delete_file(temp_path)
    else:
        file_system.move(temp_path, target_path)
    yield pa.record_batch({"records": [count]})


def _read_archives(
    report_errors: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    for path, offset, content in _iter_archive_frames(paths, max_record_bytes):
        try:
            if isinstance(content, WarcError):
                raise content
            row = parse_record(content)
            buffered_bytes += len(content)
        except WarcError as error:
            if not report_errors:
                raise WarcError(f"{path}, offset {offset}: {error}") from None
            row = {"error": str(error)}
        rows.append(row | {"file": path, "offset": offset})
        if (buffered_bytes := buffered_bytes + len(path)) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_archive_frames(
    paths: Iterable[str], max_bytes: int
) -> Iterator[tuple[str, int, bytes | WarcError]]:
    for path in paths:
        file_system, file_path = _resolve_file_system(path)
        with io.BufferedReader(
            file_system.open_input_file(file_path), _BUFFER_BYTES
        ) as stream:
            for offset, content in read_frames(stream, max_bytes):
                yield path, offset, content


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop path to a pyarrow file system and path.

    Unlike pyarrow, Hadoop does not percent-encode special characters, and uses the s3a scheme.
    """
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
