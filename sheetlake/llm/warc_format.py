"""Serialization of WARC 1.1 records and their Zstandard container files.

A file starts with a skippable frame containing a dictionary, followed by one frame per record. This allows
random access to a record by offset, while markup common to many pages is shared through the dictionary.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_SAMPLE_CHUNK_BYTES = 2**13
_READ_SIZE = 2**15


class Capture(NamedTuple):
    """The ID and URL of the page captured in a record."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The header-safe URL, with line breaks and other invalid URL characters percent-encoded."""
        return quote(self.url, _URL_SAFE_CHARACTERS) if self.url else NO_URL

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.target} {digest}').urn}>"


class Record(NamedTuple):
    """A parsed WARC record. Size and digest describe the full payload, even for a revisit, which omits it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def build_record(
    page: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit that omits the payload if an `original` with the same payload is given."""
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    http_headers = _build_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> Record:
    """Parse one WARC record. Raise `ValueError` on a content length or payload digest mismatch."""
    fields, body = _split_headers(record)
    length = int(fields.get("content-length", -1))
    if not record.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold exactly one WARC record.")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:length]) if is_http else ({}, body[:length])
    )
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    )
    if fields["warc-type"] == "revisit":
        payload_fields = (
            _parse_optional_int(http_headers.get("content-length")),
            expected_digest,
            None,
        )
    else:
        payload_fields = len(payload), hashlib.sha1(payload).hexdigest(), payload
        if expected_digest not in (None, payload_fields[1]):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest."
            )
    page = _parse_optional_int(fields.get("page-id")), fields.get("warc-target-uri")
    original = _parse_optional_int(fields.get("refers-to-page-id")), fields.get(
        "warc-refers-to"
    )
    return Record(
        fields["warc-record-id"], fields["warc-type"], *page, *original, *payload_fields
    )


def build_compressor(
    sample: Sequence[bytes], dictionary_bytes: int, level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the leading dictionary frame and a compressor that uses it.

    The dictionary is capped at 5% of the sample size, beyond which it would cost more than it saves. If there
    are too few records to train on, the dictionary is omitted, as the format allows.
    """
    chunks = [
        record[i : i + _SAMPLE_CHUNK_BYTES]
        for record in sample
        for i in range(0, len(record), _SAMPLE_CHUNK_BYTES)
    ]
    size = min(dictionary_bytes, sum(map(len, sample)) // 20)
    try:
        dictionary = zstandard.train_dictionary(
            size, chunks, k=512, d=8, f=18, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    content = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = DICTIONARY_FRAME + struct.pack("<I", len(content)) + content
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_frames(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each record frame. Raise `ValueError` if one is truncated."""
    buffer, dictionary = file.read(8), None
    if buffer.startswith(DICTIONARY_FRAME):
        content = file.read(int.from_bytes(buffer[4:], "little"))
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.decompress(content)
        buffer = b""
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while buffer := buffer or file.read(_READ_SIZE):
        offset = file.tell() - len(buffer)
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := file.read(_READ_SIZE)):
                raise ValueError(f"The file ends within the record at offset {offset}.")
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        if any(parts):
            yield offset, b"".join(parts)


def _build_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
