"""Extract text lines from a PDF."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from io import BytesIO

_OBJECT_REFERENCE = rb"(\d+)\s+\d+\s+R"
_TOKEN = re.compile(
    rb"\((?:\\.|\([^()]*\)|[^\\()])*\)|<[\da-fA-F\s]*>|/[^\s/\[(<]*|[-+.\d]+|[A-Za-z'\"*]+",
    re.DOTALL,
)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b""}

# Features the fallback parser rejects because they change string decoding or object locations.
_UNSUPPORTED_FEATURES = re.compile(
    rb"/(?:Encrypt|ObjStm|Type0|ToUnicode|Differences)\b|/Rotate\s+-?[1-9]"
)

# Text positioning requires these matrix prefixes: no scaling, reflection, rotation or page translation.
_IDENTITY_MATRICES = {b"Tm": [1, 0, 0, 1], b"cm": [1, 0, 0, 1, 0, 0]}
_UNSUPPORTED_OPERATORS = (b"Do", b'"')
_PDFPLUMBER_REQUIRED_MESSAGE = "this PDF needs pdfplumber on the executors"

# Gaps between text fragments wider than this, in thousandths of the font size, count as a space.
_WORD_GAP = 200


def text_lines(data: bytes) -> list[str]:
    """Extract the non-blank lines of every page, top to bottom.

    Uses ``pdfplumber`` if it is installed. The fallback parser supports only simple PDFs with
    untransformed text in standard fonts, and raises on others rather than returning garbled text.
    """
    try:
        import pdfplumber
    except ImportError:
        lines = [
            line
            for page in _iter_page_contents(data)
            for line in _extract_page_lines(page)
        ]
    else:
        with pdfplumber.open(BytesIO(data)) as document:
            lines = [
                line["text"]
                for page in document.pages
                for line in page.extract_text_lines()
            ]
    return [line for line in lines if line.strip()]


def _iter_page_contents(data: bytes) -> Iterator[bytes]:
    """Iterate over the content stream of each page, in page tree order."""
    if not data.startswith(b"%PDF-"):
        raise ValueError("not a PDF")
    if _UNSUPPORTED_FEATURES.search(data):
        raise ValueError(_PDFPLUMBER_REQUIRED_MESSAGE)
    objects = dict(re.findall(rb"(\d+)\s+\d+\s+obj\b(.*?)endobj", data, re.DOTALL))

    def resolve_references(source: bytes, key: bytes) -> list[bytes]:
        match = re.search(
            rb"/%b\s*(\[.*?\]|%b)" % (key, _OBJECT_REFERENCE), source, re.DOTALL
        )
        return (
            [
                objects[object_id]
                for object_id in re.findall(_OBJECT_REFERENCE, match[1])
            ]
            if match
            else []
        )

    def walk_page_tree(node: bytes) -> Iterator[bytes]:
        for child in resolve_references(node, b"Kids"):
            yield from walk_page_tree(child)
        yield b"\n".join(map(_decode_stream, resolve_references(node, b"Contents")))

    (catalog,) = resolve_references(data, b"Root")
    return walk_page_tree(*resolve_references(catalog, b"Pages"))


def _decode_stream(source: bytes) -> bytes:
    header, body = re.split(rb"stream\r?\n", source, maxsplit=1)
    return (
        zlib.decompress(body)
        if b"/FlateDecode" in header
        else body.rpartition(b"endstream")[0]
    )


def _extract_page_lines(content_stream: bytes) -> list[str]:
    """Extract the text lines of a content stream, ordered top to bottom and then left to right."""
    lines: dict[float, dict[float, str]] = defaultdict(lambda: defaultdict(str))
    x = y = leading = 0.0
    operands: list[str | float] = []
    for token in _TOKEN.findall(content_stream):
        if token[0] in b"(<":
            operands.append(_decode_string(token))
        elif token[0] in b"-+.0123456789":
            operands.append(float(token))
        elif not token.startswith(b"/"):
            if (
                token in _UNSUPPORTED_OPERATORS
                or token in _IDENTITY_MATRICES
                and operands[: len(_IDENTITY_MATRICES[token])]
                != _IDENTITY_MATRICES[token]
            ):
                raise ValueError(_PDFPLUMBER_REQUIRED_MESSAGE)
            if token == b"BT":
                x = y = 0.0
            elif token == b"Tm":
                x, y = operands[-2:]
            elif token in (b"Td", b"TD"):
                x, y = x + operands[0], y + operands[1]
            elif token in (b"T*", b"'"):
                y -= leading
            if token in (b"TL", b"TD"):
                leading = operands[-1] if token == b"TL" else -operands[-1]
            if token in (b"Tj", b"TJ", b"'"):
                fragments = [
                    (
                        operand
                        if isinstance(operand, str)
                        else " " * (-operand > _WORD_GAP)
                    )
                    for operand in operands
                ]
                lines[-round(y)][x] += "".join(fragments)
            operands = []
    return [
        " ".join(text for _, text in sorted(text_by_x.items()))
        for _, text_by_x in sorted(lines.items())
    ]


def _decode_string(token: bytes) -> str:
    def unescape(match: re.Match) -> bytes:
        return (
            bytes([int(match[1], 8) % 256])
            if match[1]
            else _ESCAPES.get(match[2], match[2])
        )

    if token.startswith(b"<"):
        return bytes.fromhex(token[1:-1].decode()).decode("cp1252", "replace")
    return re.sub(
        rb"\\(?:([0-7]{1,3})|(.))", unescape, token[1:-1], flags=re.DOTALL
    ).decode("cp1252", "replace")
