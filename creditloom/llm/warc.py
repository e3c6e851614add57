"""Write pages to WARC archives and read them back, recovering intact records from corrupt files."""

import gzip
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.groups import deduplicate_by_id, with_group_representatives
from creditloom.llm.id_joins import join_by_id
from creditloom.llm.texts import prepare_arrow_batches
from creditloom.llm.warc_format import (
    MAX_MEMBER_BYTES,
    FileBytes,
    Gap,
    Record,
    serialise_record,
    scan_archive,
    format_sha1_digest,
)
from creditloom.operators.lineage import checkpoint
from creditloom.operators.skew import lookup_join
from creditloom.session import run_concurrently
from creditloom.sources.files import Location

log = logging.getLogger(__name__)

GAP = "gap"
PAGE_ID_FIELD = "Page-ID"

_CONTENTS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "reason": pa.string(),
    }
)

# The WARC profile URI for identical-payload revisits, and the HTTP header written for every page.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

# Bytes of record data a task buffers before emitting a batch.
_BATCH_BYTES = 4 << 20

# Maximum size of an archive that Spark loads whole, and the mapping from Hadoop to Arrow URI schemes.
WHOLE_FILE_BYTES = 128 << 20
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Each rename is a round trip to the file system, so renames run concurrently.
_RENAME_THREADS = 32

Opener = Callable[[str], BinaryIO]


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 32 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``.warc.gz`` files under a new directory.

    The payload is the UTF-8 HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id stores the payload, and the others get revisit records that
    refer to it. Each record is a separate gzip member, and an archive rolls over at ``archive_bytes``.

    Whitespace and control characters in URLs are percent-encoded, and a null URL becomes ``about:blank``.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", ["html", "url"]
    )
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    large_payloads = payloads.where(F.length("payload") >= min_revisit_bytes)
    digests = large_payloads.select(
        "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    groups = with_group_representatives(digests, ["digest"], "page_id", F.max)
    revisits = groups.where("page_id != leader").select("page_id", "leader")

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = join_by_id(prepare_arrow_batches(payloads), revisits, "page_id", "left")
    records = records.withColumn("digest", F.unhex(F.sha1("payload")))
    members = records.mapInArrow(
        partial(_build_gzip_members, date, archive_bytes), "volume long, member binary"
    )
    _write_members(members, path)


def open_with_arrow(path: str) -> BinaryIO:
    """Open a Spark file URI through Arrow, which uses the credentials in the task's environment."""
    scheme, _, rest = path.partition(":")
    file_system, file_path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
    return file_system.open_input_file(file_path)


def read_archives(
    spark: SparkSession,
    path: str,
    max_member_bytes: int = MAX_MEMBER_BYTES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    opener: Opener = open_with_arrow,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path``, returning one row per intact record or gap.

    Each row has the ``archive`` and its byte ``offset`` and ``length``. A record also has its ``record_type``,
    its ``fields`` keyed by lowercase name and its ``payload``. Byte ranges that fail validation
    (:func:`creditloom.llm.warc_format.scan_archive`) get the type ``gap`` and a ``reason``, and are logged.

    Spark loads archives of up to ``whole_file_bytes`` whole. Larger ones produce the same rows, but are
    streamed from a seekable file opened with ``opener``, keeping only a few MB and the current record or gzip
    member in memory. An empty file or directory produces no rows.
    """
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    is_small = F.col("length") <= whole_file_bytes
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select("path")
    archives = large_files.unionByName(small_files, allowMissingColumns=True)
    return archives.mapInArrow(
        partial(_parse_archives, opener, max_member_bytes),
        from_arrow_schema(_CONTENTS_SCHEMA),
    )


def get_quarantined_gaps(contents: DataFrame) -> DataFrame:
    """Return the byte ranges that :func:`read_archives` skipped, with the reason for each."""
    return contents.where(F.col("reason").isNotNull()).select(
        "archive", "offset", "length", "reason"
    )


def build_page_index(contents: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per page record.

    Size and SHA-1 are computed from the stored payload. A revisit takes both from the original response, and
    ``refers_to`` is that response's page id. All three are null for a revisit whose response is missing.
    """
    fields = F.col("fields")
    records = checkpoint(
        contents.where(F.col("record_type").isin("response", "revisit")).select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "original"
            ),
        )
    )
    responses = records.where("record_type = 'response'")
    payload_metadata = F.max(
        F.struct("payload_bytes", "payload_digest", F.col("page_id").alias("refers_to"))
    ).alias("stored")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "original"
    )
    referenced_responses = (
        responses.groupBy("original")
        .agg(payload_metadata)
        .join(revisits.select("original").distinct(), "original")
    )
    resolved_revisits = lookup_join(
        revisits, referenced_responses, "original", "page_id"
    ).select("page_id", "record_type", "stored.*")
    return responses.drop("original").unionByName(
        resolved_revisits, allowMissingColumns=True
    )


def _build_gzip_members(
    date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_written = 0
    for batch in batches:
        volumes, members = [], []
        for page in batch.to_struct_array():
            volumes.append(bytes_written // archive_bytes)
            members.append(
                gzip.compress(
                    _serialise_page_record(date, **page.as_py()),
                    compresslevel=6,
                    mtime=0,
                )
            )
            if members[-1][-1]:
                members[-1] += gzip.compress(b"", mtime=0)
            bytes_written += len(members[-1])
        yield pa.record_batch(
            {
                "volume": pa.array(volumes, pa.int64()),
                "member": pa.array(members, pa.binary()),
            }
        )


def _serialise_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: bytes,
    leader: int | None,
) -> bytes:
    def build_record_id(target_page_id: int) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id} {date} {digest.hex()}')}>"

    fields = {
        "WARC-Type": "response" if leader is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": format_sha1_digest(digest),
        PAGE_ID_FIELD: str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if leader is None:
        return serialise_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(leader),
    }
    return serialise_record(fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _write_members(members: DataFrame, path: str) -> None:
    """Write gzip members with Spark's text sink, which supports every file system and commits only successful tasks.

    The sink writes each value's bytes followed by a line separator. A gzip member ends with the most significant
    byte of its uncompressed size, which is 0 below 16 MiB (larger members are followed by an empty one), so
    that byte is stripped and the NUL separator restores it.
    """
    line = F.substr("member", F.lit(1), F.length("member") - 1).cast("string")
    members.select("volume", line).write.partitionBy("volume").text(
        path, compression="none", lineSep="\0"
    )
    folder = Location(members.sparkSession, path)
    partition_dirs = [name for name in folder.names() if name.startswith("volume=")]
    if files := [
        f"{partition_dir}/{name}"
        for partition_dir in partition_dirs
        for name in (folder / partition_dir).names()
    ]:
        num_threads = min(_RENAME_THREADS, len(files))
        jobs = [
            partial(_rename_to_warc_gz, folder, files[i::num_threads])
            for i in range(num_threads)
        ]
        run_concurrently(members.sparkSession, jobs, num_threads)


def _rename_to_warc_gz(folder: Location, files: Sequence[str]) -> None:
    for name in files:
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")


def _parts(
    archive_path: str, content: bytes | None, opener: Opener, max_member_bytes: int
) -> Iterator[Record | Gap]:
    if content is None:
        with opener(archive_path) as file:
            yield from scan_archive(FileBytes(file), max_member_bytes)
    else:
        yield from scan_archive(content, max_member_bytes)


def _parse_archives(
    opener: Opener, max_member_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for archive_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for part in _parts(archive_path, content.as_py(), opener, max_member_bytes):
                rows.append(_to_content_row(archive_path, part))
                buffered_bytes += len(part.block) if isinstance(part, Record) else 0
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)


def _to_content_row(archive_path: str, part: Record | Gap) -> dict:
    byte_range = {
        "archive": archive_path,
        "offset": part.start,
        "length": part.end - part.start,
    }
    if isinstance(part, Gap):
        log.warning(
            "quarantined bytes %d to %d of %s: %s",
            part.start,
            part.end,
            archive_path,
            part.reason,
        )
        return byte_range | {"record_type": GAP, "reason": part.reason}
    return byte_range | {
        "record_type": part.fields["warc-type"],
        "fields": part.fields,
        "payload": part.payload,
    }
