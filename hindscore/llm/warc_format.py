"""Serialize and parse the Zstandard-compressed WARC file format.

A file may begin with a skippable frame containing a compression dictionary, which may itself be
compressed. Each record is then stored as one Zstandard frame. Other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for Zstandard frames (RFC 8878) and for the WARC dictionary frame.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGICS = [struct.pack("<I", 0x184D2A50 + n) for n in range(16)]
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
EMPTY_FRAME = SKIPPABLE_MAGICS[0] + bytes(4)

VERSIONS = ("WARC/1.0", "WARC/1.1")
# Headers required on every record, and additional headers required per record type.
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
BLANK_LINE = b"\r\n\r\n"
# Chunk size for stream reads.
READ_BYTES = 8 << 20

_DATE_PATTERN = re.compile(
    r"[0-9]{4}(-[0-9]{2}(-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?Z)?)?)?"
)
_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class InvalidRecordError(Exception):
    """Raised when a frame is not a valid record. The message is the error code."""


def compute_digest(content: bytes, algorithm: str = "sha1") -> str:
    """Compute a digest in WARC header format: ``<algorithm>:<base32 value>``."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            VERSIONS[-1],
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header_text.encode() + BLANK_LINE + block + BLANK_LINE


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores a file's compression dictionary."""
    content = zstandard.compress(dictionary.as_bytes())
    return DICTIONARY_MAGIC + struct.pack("<I", len(content)) + content


class _LookaheadBuffer:
    """A lazily filled buffer over a byte stream, positioned at ``offset``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._held = bytearray()
        self.offset = 0

    def has(self, length: int) -> bool:
        """Return whether at least ``length`` bytes remain, filling the buffer as needed."""
        while len(self._held) < length and (chunk := self._stream.read(READ_BYTES)):
            self._held += chunk
        return len(self._held) >= length

    def peek(self, length: int, start: int = 0) -> bytes:
        """Return ``length`` bytes (fewer at EOF) from the relative offset ``start`` without consuming them."""
        self.has(start + length)
        return bytes(memoryview(self._held)[start : start + length])

    def skip(self, length: int) -> None:
        """Discard ``length`` already buffered bytes and advance the offset."""
        del self._held[:length]
        self.offset += length

    def skip_to(self, marker: bytes) -> None:
        """Advance to the next ``marker``, or to EOF if there is none."""
        while (index := self._held.find(marker)) < 0 and self.has(
            (scanned_bytes := len(self._held)) + 1
        ):
            self.skip(max(scanned_bytes - len(marker), 0))
        self.skip(index if index >= 0 else len(self._held))


def _peek_frame_length(buffer: _LookaheadBuffer, max_bytes: int) -> int:
    """Compute the length of the next frame from its block headers without decompressing it."""
    header = buffer.peek(8).ljust(8, b"\0")
    if header[:4] in SKIPPABLE_MAGICS:
        length = 8 + int.from_bytes(header[4:], "little")
    elif header[:4] == FRAME_MAGIC:
        length = zstandard.frame_header_size(header)
        has_checksum = header[4] & 4
        is_last = False
        while not is_last and length <= max_bytes and buffer.has(length):
            block_header = int.from_bytes(buffer.peek(3, start=length), "little")
            is_last = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            length += 3 + (1 if is_rle_block else block_header >> 3)
        length += 4 if has_checksum else 0
    else:
        raise InvalidRecordError("not_a_frame")
    if length > max_bytes:
        raise InvalidRecordError("record_too_large")
    if not buffer.has(length):
        raise InvalidRecordError("truncated_frame")
    return length


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    chunks, size = [], 0
    try:
        for chunk in decompressor.read_to_iter(frame):
            chunks.append(chunk)
            size += len(chunk)
            if size > max_bytes:
                raise InvalidRecordError("record_too_large")
    except zstandard.ZstdError as error:
        raise InvalidRecordError("corrupt_frame") from error
    return b"".join(chunks)


def _create_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        content = _decompress_frame(zstandard.ZstdDecompressor(), content, max_bytes)
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))
    except zstandard.ZstdError as error:
        raise InvalidRecordError("corrupt_dictionary") from error


def _check_digest(expected: str | None, content: bytes, reason: str) -> None:
    """Validate ``content`` against a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise InvalidRecordError(reason)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its headers, keyed by lowercase name, and its payload without HTTP headers."""
    header_bytes, separator, body = record.partition(BLANK_LINE)
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise InvalidRecordError("bad_version")
    headers = {}
    for name, colon, value in (line.partition(":") for line in lines):
        name, value = name.lower(), value.strip(" \t")
        if (
            not (separator and colon and name)
            or name in headers
            and name in REQUIRED_HEADERS
        ):
            raise InvalidRecordError("bad_header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not all(
        map(
            headers.get,
            REQUIRED_HEADERS
            + REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
        )
    ):
        raise InvalidRecordError("missing_header")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise InvalidRecordError("bad_date")
    length = headers["content-length"]
    if not _LENGTH_PATTERN.fullmatch(length) or body[int(length) :] != BLANK_LINE:
        raise InvalidRecordError("bad_length")
    block = body[: int(length)]
    _check_digest(headers.get("warc-block-digest"), block, "bad_block_digest")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers.get("warc-payload-digest"), payload, "bad_payload_digest")
    return headers, payload


def read_records(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, int, dict | None, bytes | None, str | None]]:
    """Yield ``(offset, length, headers, payload, error)`` for each record, streaming one frame at a time.

    A run of undecodable bytes is reported as a single error, and reading resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    buffer = _LookaheadBuffer(stream)
    while buffer.has(1):
        offset, record = buffer.offset, None
        try:
            frame = buffer.peek(_peek_frame_length(buffer, max_bytes))
            if frame.startswith(FRAME_MAGIC):
                record = _decompress_frame(decompressor, frame, max_bytes)
            elif frame.startswith(DICTIONARY_MAGIC) and offset == 0:
                decompressor = _create_decompressor(frame[8:], max_bytes)
            buffer.skip(len(frame))
            if record is not None:
                yield offset, len(frame), *parse_record(record), None
        except InvalidRecordError as error:
            if record is None:
                buffer.skip(1)
                buffer.skip_to(FRAME_MAGIC)
            yield offset, buffer.offset - offset, None, None, str(error)
