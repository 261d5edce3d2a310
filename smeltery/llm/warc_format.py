"""Binary encoding and decoding of Zstandard-compressed web archives.

Records follow WARC 1.1 (ISO 28500). Per the IIPC's "Zstandard Compression for WARC Files", each
record is a separate frame, and a skippable frame at the start of a file may hold the dictionary.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, the dictionary frame and all skippable frames.
_DATA_FRAME_MAGIC = 0xFD2FB528
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_RUN_LENGTH_BLOCK = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
# If any of these is present, the stored bytes differ from those the payload digest covers.
_PARTIAL_PAYLOAD_FIELDS = {"warc-truncated", "warc-segment-number", "transfer-encoding"}
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive is malformed."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of a file."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_frames(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes | WarcError]]:
    """Yield the offset of each data frame with its decompressed content or a `WarcError`.

    Reading continues after a frame that fails to decode, since its block headers still give its
    length. It stops once frame boundaries can no longer be determined.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            frame_type = int.from_bytes(magic, "little")
            if frame_type == _DATA_FRAME_MAGIC:
                yield offset, _decode_frame(
                    _iter_frame_parts(stream, magic), decompressor, max_bytes
                )
            elif frame_type in _SKIPPABLE_FRAME_MAGICS:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                if size > max_bytes:
                    raise WarcError(
                        f"a skippable frame is longer than {max_bytes} bytes"
                    )
                content = _read_exactly(stream, size)
                if frame_type == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _build_decompressor(content, max_bytes)
            else:
                raise WarcError("no Zstandard frame starts here")
            offset = stream.tell()
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(str(error))


def parse_record(content: bytes) -> dict[str, object]:
    """Parse exactly one WARC record, validating its header, length and digests."""
    header, separator, rest = content.partition(_BLANK_LINE)
    version, fields = _parse_header(header, strict=True)
    if version not in _VERSIONS or not separator:
        raise WarcError("the frame does not start with a WARC header")
    if missing := [name for name in _MANDATORY_FIELDS if name not in fields]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    block = rest.removesuffix(_BLANK_LINE)
    if _number(fields["content-length"]) != len(block) or len(block) == len(rest):
        raise WarcError(
            "the frame does not hold one record of the stated Content-Length"
        )
    _check_digest(fields, "warc-block-digest", block)

    payload, status, http_fields = block, None, {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        start_line, http_fields = _parse_header(http_header, strict=False)
        if start_line.startswith("HTTP/"):
            status = _number(start_line.partition(" ")[2][:3])
    payload_size = len(payload)
    if fields["warc-type"] == "revisit":
        payload = None
        payload_size = _number(http_fields.get("content-length", ""))
    elif _PARTIAL_PAYLOAD_FIELDS.isdisjoint([*fields, *http_fields]):
        _check_digest(fields, "warc-payload-digest", payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "fields": fields,
        "http_status": status,
        "payload_bytes": payload_size,
        "payload": payload,
    }


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise WarcError("the file ends inside a frame")
    return content


def _iter_frame_parts(stream: BinaryIO, magic: bytes) -> Iterator[bytes]:
    """Yield the header, blocks and checksum of a data frame. A block decodes to at most 128 KB."""
    header = magic + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    yield header
    is_last = False
    while not is_last:
        block_header = _read_exactly(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        yield block_header + _read_exactly(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else size
        )
    if zstandard.get_frame_parameters(header).has_checksum:
        yield _read_exactly(stream, 4)


def _decode_frame(
    parts: Iterator[bytes], decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes | WarcError:
    decoder = decompressor.decompressobj()
    content = bytearray()
    frame_error = None
    for part in parts:
        if frame_error:
            continue
        try:
            content += decoder.decompress(part)
        except zstandard.ZstdError as error:
            frame_error = WarcError(str(error))
        if len(content) > max_bytes:
            frame_error = WarcError(f"the record is longer than {max_bytes} bytes")
    return frame_error or bytes(content)


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == _DATA_FRAME_MAGIC:
        if zstandard.frame_content_size(dictionary) > max_bytes:
            raise WarcError(f"the dictionary is longer than {max_bytes} bytes")
        dictionary = zstandard.decompress(dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_header(header: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Return the first line and the fields by lowercased name. Repeated fields are comma-joined."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if strict and not (name and colon):
            raise WarcError("a header line is not of the form name: value")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields


def _number(text: str) -> int | None:
    return int(text) if text.isascii() and text.isdigit() and len(text) < 19 else None


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise WarcError(f"the content does not have the stated {name}")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
