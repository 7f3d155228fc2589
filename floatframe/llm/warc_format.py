"""Low-level WARC format support: serialize a record, and scan a file for valid records with error recovery."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 31
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
LONGEST_START = len(b"WARC/1.1\r\n")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
MAX_HEADER_BYTES = 2**20
WINDOW_BYTES = 4 * 2**20
STEP_BYTES = 2**14


class WarcRecord(NamedTuple):
    """A record with lowercase header names. ``offset`` and ``length`` locate it, or its gzip member, in the file."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it is an HTTP message. Transfer encodings are not decoded."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the validation error raised at its start."""

    offset: int
    length: int
    problem: str


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def build_gzip_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member, adding its content length and block digest and omitting null headers."""
    computed_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**headers, **computed_headers}.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]),
        compression_level,
        GZIP_WINDOW,
    )


class _BufferedFileView:
    """A sliceable view of a seekable file, backed by a single sliding buffer."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self._size = size
        self._start = 0
        self._buffer = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start = min(span.start, self._size)
        stop = min(span.stop, self._size)
        if start < self._start or stop > self._start + len(self._buffer):
            self._file.seek(start)
            self._start, self._buffer = start, self._file.read(
                max(stop - start, WINDOW_BYTES)
            )
        return self._buffer[start - self._start : stop - self._start]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = (
        re.sub(rb"\r\n[ \t]+", b" ", header_bytes)
        .decode(errors="replace")
        .split("\r\n")[1:]
    )
    fields = [line.partition(":") for line in lines]
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    is_well_formed = {"warc-type", "warc-record-id"} <= headers.keys() and all(
        colon for _, colon, _ in fields
    )
    if not is_well_formed or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise CorruptRecordError("bad header")
    return headers


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    algorithm, _, value = expected_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = (
        encode(digest).decode()
        for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
    )
    return any(
        value.rstrip("=").upper() == encoded.rstrip("=").upper()
        for encoded in encoded_digests
    )


def _parse_plain_record(
    data: bytes | _BufferedFileView, offset: int, max_bytes: int
) -> WarcRecord:
    head = data[offset : offset + STEP_BYTES]
    if not VERSION_LINE.match(head):
        raise CorruptRecordError("no version line")
    head, separator, _ = (
        head if BLANK_LINE in head else data[offset : offset + MAX_HEADER_BYTES]
    ).partition(BLANK_LINE)
    if not separator:
        raise CorruptRecordError("bad header")
    headers = _parse_headers(head)
    start = offset + len(head) + len(BLANK_LINE)
    stop = start + int(headers["content-length"])
    if stop + len(BLANK_LINE) > len(data):
        raise CorruptRecordError("cut off")
    if stop - start > max_bytes:
        raise CorruptRecordError("too large")
    if data[stop : stop + len(BLANK_LINE)] != BLANK_LINE:
        raise CorruptRecordError("wrong length")
    if not _matches_digest(
        block := data[start:stop], headers.get("warc-block-digest", "")
    ):
        raise CorruptRecordError("wrong digest")
    return WarcRecord(offset, stop + len(BLANK_LINE) - offset, headers, block)


def _decompress_member(
    data: _BufferedFileView, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset``, verify its checksum, and return its content and compressed length."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    content = bytearray()
    position = offset
    while not decompressor.eof:
        if not (chunk := data[position : position + STEP_BYTES]):
            raise CorruptRecordError("cut off")
        position += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("bad gzip member") from error
        if len(content) > max_bytes + MAX_HEADER_BYTES:
            raise CorruptRecordError("too large")
    return bytes(content), position - len(decompressor.unused_data) - offset


def _find_next_start(
    data: bytes | _BufferedFileView, offset: int, pattern: re.Pattern[bytes]
) -> int:
    for start in range(offset, len(data), STEP_BYTES):
        if match := pattern.search(data[start : start + STEP_BYTES + LONGEST_START]):
            return start + match.start()
    return len(data)


def _scan_with_recovery(
    data: bytes | _BufferedFileView, max_bytes: int, in_member: bool
) -> Iterator[WarcRecord | CorruptRange]:
    offset, corrupt_range = 0, None
    while offset < len(data):
        try:
            if not in_member and data[offset : offset + len(GZIP_MAGIC)] == GZIP_MAGIC:
                content, length = _decompress_member(data, offset, max_bytes)
                entries = [
                    entry._replace(offset=offset, length=length)
                    for entry in _scan_with_recovery(content, max_bytes, True)
                ]
            else:
                entries = [_parse_plain_record(data, offset, max_bytes)]
                length = entries[0].length
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_start(
                data, offset + 1, VERSION_LINE if in_member else RECORD_START
            )
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset, corrupt_range = offset + length, None
    if corrupt_range:
        yield corrupt_range._replace(length=offset - corrupt_range.offset)


def scan_file(
    file: BinaryIO, size: int, max_record_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the records and corrupt ranges of a plain or gzipped file, in order. Together they cover every byte.

    After a validation failure, the scan tries each later gzip magic number or version line until one validates.
    Only one record or gzip member is held in memory at a time.
    """
    return _scan_with_recovery(_BufferedFileView(file, size), max_record_bytes, False)
