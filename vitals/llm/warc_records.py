"""Serialise and parse WARC 1.1 records, stored as Zstandard frames with a shared dictionary."""

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Magic number and header layout of the skippable frame that the format reserves for the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_DIGEST_PREFIX = "sha256:"
_BLANK_LINE = b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URL
    )


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None = None,
) -> bytes:
    """Serialise a response record, or a revisit record with no payload if `original` (page id and URL) is given."""
    digest = hashlib.sha256(payload).hexdigest()
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": _DIGEST_PREFIX + digest,
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def train_dictionary(records: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary on the records, falling back to their raw content if training fails."""
    try:
        return zstandard.train_dictionary(max_bytes, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:max_bytes]


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the dictionary frame that starts an archive. Standard Zstandard tools skip it."""
    content = zstandard.compress(dictionary)
    return struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(content)) + content


def record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def _load_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the archive's dictionary, if any, and position the stream at the first record."""
    header_size = struct.calcsize(_FRAME_HEADER)
    magic, size = struct.unpack(
        _FRAME_HEADER, archive.read(header_size).ljust(header_size)
    )
    if magic != DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    content = archive.read(size)
    dictionary = (
        zstandard.decompress(content)
        if content.startswith(zstandard.FRAME_HEADER)
        else content
    )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.decode(errors="replace").lower()] = value.strip().decode(
            errors="replace"
        )
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    message = io.BytesIO(block)
    http_headers = _read_header_fields(message)
    payload = message.read()
    expected_digest = fields.get("warc-payload-digest", "")
    expected_digest = (
        expected_digest.removeprefix(_DIGEST_PREFIX)
        if re.fullmatch(_DIGEST_PREFIX + "[0-9a-f]{64}", expected_digest)
        else None
    )
    if fields["warc-type"] == "revisit":
        payload = None
        size = http_headers.get("content-length")
        digest = expected_digest
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} does not have its stated digest."
            )
    int_fields = {
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
        "payload_bytes": size,
    }
    url = fields.get("warc-target-uri", _PLACEHOLDER_URL)
    return {
        **{
            name: None if value is None else int(value)
            for name, value in int_fields.items()
        },
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "payload": payload,
    }


def read_records(archive: BinaryIO, offset: int | None = None) -> Iterator[dict]:
    """Stream an archive's response and revisit records, from the start or from the record at byte `offset`."""
    decompressor = _load_decompressor(archive)
    if offset is not None:
        archive.seek(offset)
    stream = io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True, closefd=False),
        1 << 16,
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        fields = _read_header_fields(stream)
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short.")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_record(fields, block)
