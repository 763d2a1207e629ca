"""WARC record format and Zstandard framing: a dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

from eodlake.errors import LakeError

# Magic numbers of Zstandard skippable frames, and the one that identifies an archive's dictionary frame.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Fields the WARC standard requires in every record, and additional required fields by record type.
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER)
_BLANK_LINE = b"\r\n\r\n"
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_CHUNK_BYTES = 8192


class WarcError(LakeError):
    """Raised when an archive or one of its records is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with either its decompressed content or a decoding error."""

    offset: int
    size: int
    content: bytes | None
    error: str | None


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return a digest in WARC field format, e.g. ``sha1:`` followed by 32 Base32 characters."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed
    )


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding the block's digest and length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"\r\n{name}: {value}"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join(
        (b"WARC/1.1", header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE)
    )


def iter_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Decode an archive frame by frame, resuming at the next frame header after corrupt data."""
    decompressor = zstandard.ZstdDecompressor()
    while prefix := stream.read(_SKIPPABLE_HEADER_BYTES):
        offset = stream.tell() - len(prefix)
        magic, size = struct.unpack(
            _SKIPPABLE_HEADER, prefix.ljust(_SKIPPABLE_HEADER_BYTES, b"\xff")
        )
        try:
            if magic not in SKIPPABLE_MAGICS:
                content = _decode_frame(stream, decompressor, prefix)
                yield Frame(offset, stream.tell() - offset, content, None)
                continue
            skippable_data = _read_exactly(stream, size)
            if magic == DICTIONARY_MAGIC and offset == 0:
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=_load_dictionary(skippable_data)
                )
        except (zstandard.ZstdError, WarcError) as error:
            _seek_frame(stream, offset + 1)
            yield Frame(offset, stream.tell() - offset, None, str(error))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate that a frame holds exactly one record and return its fields (keyed by lowercase name) and payload.

    For an HTTP message, the payload is the raw body as transmitted.
    """
    header, _, remainder = record.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    block = remainder[: -len(_BLANK_LINE)]
    length = fields["content-length"]
    if not (
        re.fullmatch("[0-9]{1,18}", length)
        and int(length) == len(block)
        and remainder.endswith(_BLANK_LINE)
    ):
        raise WarcError("Content-Length does not match the record")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(fields, "warc-block-digest", block)
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _verify_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError("The frame does not begin with a WARC version")
    parts = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in parts):
        raise WarcError("A header line is no field")
    fields = {name.lower(): value.strip() for name, _, value in parts}
    required = REQUIRED_FIELDS + REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())
    if missing := [name for name in required if not fields.get(name)]:
        raise WarcError(f"Missing fields: {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("WARC-Date is no UTC time")
    return fields


def _verify_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    """Verify ``data`` against a Base32 or hexadecimal digest field. Unknown algorithms are skipped."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        ):
            raise WarcError(f"The content does not match {field_name}")


def _load_dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    if data.startswith(zstandard.FRAME_HEADER):
        data = _decode_frame(io.BytesIO(data), zstandard.ZstdDecompressor(), b"")
    return zstandard.ZstdCompressionDict(data)


def _decode_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, prefix: bytes
) -> bytes:
    """Decode one frame, starting with the already-read ``prefix``, and leave the stream at the end of the frame."""
    decoder = decompressor.decompressobj()
    decoded_chunks = [decoder.decompress(prefix)]
    while not decoder.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            raise WarcError("The archive ends within a frame")
        decoded_chunks.append(decoder.decompress(chunk))
    stream.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return b"".join(decoded_chunks)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    start = stream.tell()
    if start + size > stream.seek(0, io.SEEK_END):
        raise WarcError("The archive ends within a skippable frame")
    stream.seek(start)
    return stream.read(size)


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first frame header at or after ``start``, or to EOF if there is none."""
    while True:
        stream.seek(start)
        chunk = stream.read(_CHUNK_BYTES)
        if (header_offset := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(start + header_offset)
        if header_offset >= 0 or len(chunk) < _CHUNK_BYTES:
            return
        start += _CHUNK_BYTES - len(zstandard.FRAME_HEADER) + 1
