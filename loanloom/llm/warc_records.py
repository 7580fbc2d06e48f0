"""Serialization and parsing of Zstandard-compressed WARC files, following the IIPC specifications."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Zstandard magic numbers: skippable frames, the skippable frame that holds a WARC's
# dictionary, and a compressed frame.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
MAX_DICTIONARY_BYTES = 8 * 2**20

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_RLE_BLOCK_TYPE = 1


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` that are None and adding the length and digest of ``block``."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1].decode(),
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Validate a complete record and return its fields and HTTP headers (keyed by lowercase name) and payload."""
    header, separator, body = record.partition(_BLANK_LINE)
    version, _, header = header.partition(b"\r\n")
    if version not in _VERSIONS or not separator:
        raise WarcError("the record has no WARC 1.0 or 1.1 header")
    fields = _parse_fields(header, is_strict=True)
    needs_target = fields.get("warc-type") in _TYPES_WITH_TARGET
    for name in (*REQUIRED_FIELDS, *["warc-target-uri"] * needs_target):
        if not fields.get(name):
            raise WarcError(f"the field {name} is missing")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError(f"{fields['warc-date']} is no WARC date")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise WarcError(
            f"the frame does not hold exactly {fields['content-length']} bytes of content and a blank line"
        )
    _verify_digest(fields.get("warc-block-digest", ""), block, "content")

    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    raw_http_header, _, payload = block.partition(_BLANK_LINE)
    http_headers = _parse_fields(raw_http_header.partition(b"\r\n")[2], is_strict=False)
    if _has_verifiable_payload(fields, http_headers):
        _verify_digest(fields.get("warc-payload-digest", ""), payload, "payload")
    return fields, http_headers, payload


class FrameReader:
    """Streams an archive, holding one frame in memory at a time. ``offset`` is the start of the current frame."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int):
        self.offset = 0
        self._stream = stream
        self._limit = max_record_bytes
        self._position = 0
        self._decompressor = zstandard.ZstdDecompressor()

    def frames(self) -> Iterator[bytes]:
        """Yield each record's frame. Boundaries come from block headers, so corrupt content affects no other frame."""
        while magic := self._stream.read(4):
            self.offset = self._position
            self._position += len(magic)
            if magic == FRAME_MAGIC:
                yield self._rest_of_frame()
            elif (magic_number := int.from_bytes(magic, "little")) in SKIPPABLE_MAGICS:
                content = self._read(int.from_bytes(self._read(4), "little"))
                if magic_number == DICTIONARY_MAGIC:
                    self._load_dictionary(content)
            else:
                raise WarcError("no Zstandard frame begins here")

    def decompress(self, frame: bytes) -> bytes:
        return _decompress(self._decompressor, frame, self._limit)

    def _load_dictionary(self, content: bytes) -> None:
        if self.offset:
            raise WarcError("a dictionary may only begin the file")
        if content.startswith(FRAME_MAGIC):
            content = _decompress(self._decompressor, content, MAX_DICTIONARY_BYTES)
        try:
            self._decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        except zstandard.ZstdError as error:
            raise WarcError(f"the dictionary is damaged: {error}") from error

    def _rest_of_frame(self) -> bytes:
        frame = bytearray(FRAME_MAGIC + self._read(1))
        has_checksum = frame[-1] >> 2 & 1
        frame += self._read(zstandard.frame_header_size(frame) - len(frame))
        is_last_block = False
        while not is_last_block:
            frame += self._read(3)
            block_header = int.from_bytes(frame[-3:], "little")
            is_last_block = block_header & 1
            frame += self._read(
                1 if block_header >> 1 & 3 == _RLE_BLOCK_TYPE else block_header >> 3
            )
        return bytes(frame + self._read(4 * has_checksum))

    def _read(self, size: int) -> bytes:
        self._position += size
        if self._position - self.offset > 2 * max(self._limit, MAX_DICTIONARY_BYTES):
            raise WarcError(
                f"the frame is too long for a record of {self._limit} bytes"
            )
        data = self._stream.read(size)
        if len(data) < size:
            raise WarcError("the file ends inside a frame")
        return data


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise WarcError(f"the frame holds more than {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise WarcError(f"the frame cannot be decoded: {error}") from error


def _parse_fields(header: bytes, is_strict: bool) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        if field_match := _FIELD_PATTERN.fullmatch(line):
            name = field_match[1].lower()
            value = field_match[2].strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif is_strict:
            raise WarcError(f"{line[:80]!r} is no header field")
    return fields


def _has_verifiable_payload(
    fields: dict[str, str], http_headers: dict[str, str]
) -> bool:
    """Check whether the payload digest can be verified from this record alone.

    It cannot if the digested bytes are stored in other records, truncated, or transfer-encoded (chunked).
    """
    is_complete = fields.keys().isdisjoint(("warc-truncated", "warc-segment-number"))
    return (
        fields["warc-type"] == "response"
        and is_complete
        and "transfer-encoding" not in http_headers
    )


def _verify_digest(labelled_digest: str, data: bytes, part_name: str) -> None:
    """Verify ``data`` against a base32 or hexadecimal digest. Unsupported algorithms are skipped."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise WarcError(f"the {part_name} does not match its digest")
