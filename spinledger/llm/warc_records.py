"""Serialize and parse WARC records (ISO 28500), with one gzip member per record."""

import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"

# Read chunk size, and the maximum size of a WARC or HTTP header block.
_CHUNK_BYTES = 16 << 10
_MAX_HEADER_BYTES = 16 << 20


def compute_labelled_digest(data: bytes) -> str:
    """Return a WARC digest header value in the form ``sha1:<base32>``."""
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is ``None``."""
    block_headers = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return zlib.compress(
        b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _RECORD_END]),
        wbits=_GZIP_WBITS,
    )


def read_records(
    archive: io.BufferedReader, include_payloads: bool = True
) -> Iterator[dict]:
    """Stream an archive's records one at a time. Payloads are buffered only if ``include_payloads`` is true.

    Each unparseable byte range yields one entry with a ``problem``, and reading resumes at the next record.
    """
    corrupt_range = None
    while archive.peek(1):
        offset = archive.tell()
        try:
            record = _record(
                io.BufferedReader(_GzipMemberReader(archive), _CHUNK_BYTES),
                include_payloads,
            )
        except (ValueError, zlib.error) as error:
            corrupt_range = corrupt_range or {"offset": offset, "problem": str(error)}
            _seek_member(archive, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range | {"length": offset - corrupt_range["offset"]}
            corrupt_range = None
        yield record | {"offset": offset, "length": archive.tell() - offset}
    if corrupt_range:
        yield corrupt_range | {"length": archive.tell() - corrupt_range["offset"]}


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current offset. Once fully read, the archive is positioned at the next."""

    def __init__(self, archive: io.BufferedReader):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read1(
                _CHUNK_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("the archive ends inside a record")
        buffer[: len(data)] = data
        return len(data)


class _DigestVerifier:
    """Verifies streamed bytes against a base32 or hex digest header such as ``sha1:...``."""

    def __init__(self, header: str | None):
        algorithm, _, self._claimed = (header or "sha1:").partition(":")
        algorithm = algorithm.lower().replace("-", "")
        self._known = algorithm in ("md5", "sha1", "sha256", "sha512")
        self.state = hashlib.new(algorithm if self._known else "sha1")

    def holds(self) -> bool:
        encoded_digests = self.state.hexdigest().upper(), b32encode(
            self.state.digest()
        ).decode().rstrip("=")
        return self._known and self._claimed.upper().rstrip("=") in (
            "",
            *encoded_digests,
        )


def _record(member: io.BufferedReader, include_payloads: bool) -> dict:
    if not member.readline(_CHUNK_BYTES).startswith(b"WARC/"):
        raise ValueError("a gzip member that is no WARC record")
    headers = _parse_headers(_read_header_block(member, _MAX_HEADER_BYTES))
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no Content-Length")
    content_length = int(headers["content-length"])
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers = (
        _read_header_block(member, min(content_length, _MAX_HEADER_BYTES))
        if is_http
        else b""
    )

    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    payload_verifier = _DigestVerifier(headers.get("warc-payload-digest"))
    sha1 = (
        payload_verifier.state
        if payload_verifier.state.name == "sha1"
        else hashlib.sha1()
    )
    block_verifier.state.update(http_headers)
    chunks = []
    remaining_bytes = content_length - len(http_headers)
    while chunk := member.read(min(remaining_bytes, 64 * _CHUNK_BYTES)):
        remaining_bytes -= len(chunk)
        for hasher in {block_verifier.state, payload_verifier.state, sha1}:
            hasher.update(chunk)
        if include_payloads:
            chunks.append(chunk)
    if remaining_bytes or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise ValueError("the record does not end where its Content-Length says")

    # A revisit's payload digest describes the original record, so it cannot be verified here.
    verifiers = (
        {"block": block_verifier}
        if headers.get("warc-type") == "revisit"
        else {"block": block_verifier, "payload": payload_verifier}
    )
    return {
        "headers": headers,
        "http_head": http_headers.decode("latin-1") if is_http else None,
        "payload": b"".join(chunks) if include_payloads else None,
        "payload_bytes": content_length - len(http_headers),
        "payload_digest": sha1.hexdigest(),
        "problem": next(
            (
                f"wrong {name} digest"
                for name, verifier in verifiers.items()
                if not verifier.holds()
            ),
            None,
        ),
    }


def _read_header_block(member: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to ``max_bytes``."""
    header_block = bytearray()
    while line := member.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name. A line starting with whitespace continues the previous one."""
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in lines if colon}


def _seek_member(archive: io.BufferedReader, start: int) -> None:
    """Seek to the first gzip magic number at or after ``start``, or to EOF if there is none."""
    while True:
        archive.seek(start)
        chunk = archive.read(_CHUNK_BYTES)
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            archive.seek(start + magic_offset)
        if magic_offset >= 0 or len(chunk) < _CHUNK_BYTES:
            return
        start += _CHUNK_BYTES - len(_GZIP_MAGIC)
