"""Serialise WARC records (ISO 28500) and parse archives, recovering valid records from corrupt ones."""

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_RECORD_END = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Input chunk size for decompression, and the maximum decompressed size of a gzip member.
_INFLATE_BYTES = 1 << 14
MAX_MEMBER_BYTES = 1 << 30

# Window size for finding the start of a record or the end of its header, and the maximum start marker length.
_SEARCH_BYTES = 1 << 12
_START_BYTES = len(b"WARC/0.18\r\n")


class FileBytes:
    """A view of a seekable file that supports ``len`` and slicing while buffering only one block in memory."""

    def __init__(self, file: BinaryIO, block_bytes: int = 4 << 20) -> None:
        self._file, self._block_bytes = file, block_bytes
        self._size = file.seek(0, os.SEEK_END)
        self._start, self._block = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key: slice) -> bytes:
        start, stop, _ = key.indices(self._size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._block):
            self._file.seek(start)
            self._start, self._block = start, self._file.read(
                max(stop - start, self._block_bytes)
            )
        return self._block[start - self._start : stop - self._start]


Archive = bytes | FileBytes


@dataclass(frozen=True)
class Record:
    """A validated WARC record with lowercase header field names.

    ``start`` and ``end`` are the byte offsets of the record, or of its gzip member, in the archive.
    A corrupt member has no known end, so both are set to the member's start offset.
    """

    start: int
    end: int
    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw HTTP body, or the entire block if the record is not an HTTP message."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(b"\r\n\r\n")[2]
        return self.block


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised for an invalid record or gzip member. ``inflated`` holds any partially decompressed data."""

    def __init__(self, reason: str, inflated: bytes = b"") -> None:
        super().__init__(reason)
        self.inflated = inflated


def serialise_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a WARC record, adding the block digest and content length to its header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        + "\r\n"
    )
    return header.encode() + block + _RECORD_END


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def scan_archive(
    archive: Archive, max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[Record | Gap]:
    """Yield the valid records and gaps that together cover every byte of a plain or gzipped archive.

    After a validation error, parsing resumes at the next valid gzip member or record, without relying on
    the corrupt record's declared length. A gzip member may contain several records; corruption between
    them is reported as a gap with the member's offsets. If such a member is itself truncated or corrupt,
    it is reported as a gap, but any records that can be decompressed and verified by digest are recovered.
    """
    return _scan_records(archive, _RECORD_START, max_member_bytes)


def _scan_records(
    data: Archive, start_pattern: re.Pattern, max_member_bytes: int
) -> Iterator[Record | Gap]:
    offset, gap, recovered_ids = 0, None, set()
    while offset < len(data):
        try:
            if max_member_bytes and _matches_at(data, offset, _GZIP_MAGIC):
                entries = _parse_gzip_member(data, offset, max_member_bytes)
            else:
                entries = [_parse_record(data, offset)]
                # Gzip stores incompressible data verbatim, so the scan may find an already recovered record.
                if entries[0].fields["warc-record-id"] in recovered_ids:
                    raise _CorruptRecordError(
                        "the record was rescued from its gzip member"
                    )
        except _CorruptRecordError as error:
            for record in _recover_records(error.inflated):
                recovered_ids.add(record.fields["warc-record-id"])
                yield replace(record, start=offset, end=offset)
            start, offset = offset, _find_next_start(data, offset + 1, start_pattern)
            gap = replace(gap, end=offset) if gap else Gap(start, offset, str(error))
            continue
        if gap:
            yield gap
        yield from (
            entry for entry in entries if isinstance(entry, Record) or entry.reason
        )
        offset, gap = entries[-1].end, None
    if gap:
        yield gap


def _matches_at(data: Archive, offset: int, expected: bytes) -> bool:
    return data[offset : offset + len(expected)] == expected


def _find_next_start(data: Archive, offset: int, start_pattern: re.Pattern) -> int:
    """Return the position of the first match at or after ``offset``, or ``len(data)`` if there is none."""
    for window_start in range(offset, len(data), _SEARCH_BYTES):
        match = start_pattern.search(
            data[window_start : window_start + _SEARCH_BYTES + _START_BYTES]
        )
        if match and match.start() < _SEARCH_BYTES:
            return window_start + match.start()
    return len(data)


def _recover_records(decompressed: bytes) -> list[Record]:
    """Recover digest-verified records from a corrupt member. A sole record is presumed corrupt and dropped."""
    records = [
        entry
        for entry in _scan_records(decompressed, _VERSION_LINE, 0)
        if isinstance(entry, Record)
    ]
    if len(records) < 2:
        return []
    return [
        record
        for record in records
        if _get_declared_digest(record.fields)[0] in _DIGEST_ALGORITHMS
    ]


def _parse_gzip_member(data: Archive, start: int, max_bytes: int) -> list[Record | Gap]:
    """Parse the gzip member at ``start``. An empty member is not an error and produces a gap with no reason."""
    decompressed, end = _decompress_member(data, start, max_bytes)
    entries = []
    for entry in _scan_records(decompressed, _VERSION_LINE, 0):
        if isinstance(entry, Gap):
            entry = replace(
                entry,
                reason=f"{entry.reason}, in bytes {entry.start} to {entry.end} of the inflated member",
            )
        entries.append(replace(entry, start=start, end=end))
    return entries or [Gap(start, end, "")]


def _decompress_member(data: Archive, offset: int, max_bytes: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(wbits=31)
    decompressed = bytearray()
    while not decompressor.eof:
        if offset == len(data):
            raise _CorruptRecordError("the gzip member is cut off", bytes(decompressed))
        chunk = data[offset : offset + _INFLATE_BYTES]
        offset += len(chunk)
        try:
            decompressed += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError(
                "the gzip member is corrupt", bytes(decompressed)
            ) from error
        if len(decompressed) > max_bytes:
            raise _CorruptRecordError(
                f"the gzip member holds more than {max_bytes} bytes"
            )
    return bytes(decompressed), offset - len(decompressor.unused_data)


def _parse_header_fields(data: Archive, offset: int) -> Iterator[tuple[str, str, int]]:
    """Yield the lowercase name, unfolded value and end offset of each consecutive header field from ``offset``."""
    window_size = _SEARCH_BYTES
    while True:
        window = data[offset : offset + window_size]
        consumed = 0
        is_last = len(window) < window_size
        # A value may be folded onto the next line, so a field is only known to be complete once that line is read in full.
        last_newline = len(window) if is_last else window.rfind(b"\n")
        while (match := _FIELD.match(window, consumed)) and match.end() <= last_newline:
            consumed = match.end()
            value = _HEADER_CONTINUATION.sub(
                " ", match[2].decode(errors="replace")
            ).strip(" \t")
            yield match[1].decode().lower(), value, offset + consumed
        if not match and consumed <= last_newline:
            return
        offset = offset + consumed
        window_size = window_size if consumed else 4 * window_size


def _parse_record(data: Archive, start: int) -> Record:
    if not (version := _VERSION_LINE.match(data[start : start + _START_BYTES])):
        raise _CorruptRecordError("no version line")
    fields, offset = {}, start + version.end()
    for name, value, end in _parse_header_fields(data, offset):
        # A header truncated mid-value runs into the next record's header. Reject it so that the next record isn't lost.
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError(f"the field {name} comes twice")
        fields[name], offset = value, end
    if not _matches_at(data, offset, b"\r\n"):
        raise _CorruptRecordError("a malformed field")
    if missing_fields := [name for name in _REQUIRED_FIELDS if name not in fields]:
        raise _CorruptRecordError(f"no field {missing_fields[0]}")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("the content length is no number")

    block_end = offset + 2 + int(fields["content-length"])
    if not _matches_at(data, block_end, _RECORD_END):
        raise _CorruptRecordError("the record doesn't end where its length says")
    block = data[offset + 2 : block_end]
    if not _digest_matches(fields, block):
        raise _CorruptRecordError("the block doesn't match its digest")
    return Record(start, block_end + len(_RECORD_END), fields, block)


def _get_declared_digest(fields: Mapping[str, str]) -> tuple[str, str]:
    algorithm, _, digest = fields.get("warc-block-digest", "").lower().partition(":")
    return algorithm, digest


def _digest_matches(fields: Mapping[str, str], block: bytes) -> bool:
    """Check the block against its declared Base32 or hex digest. A missing or unsupported algorithm always passes."""
    algorithm, declared_digest = _get_declared_digest(fields)
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return declared_digest.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
