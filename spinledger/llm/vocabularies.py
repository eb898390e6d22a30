"""Helpers for loading tokenizer files and decoding byte-level vocabularies."""

import json
import os
from itertools import count
from pathlib import Path


def _build_byte_alphabet() -> str:
    """Build the byte-to-character mapping: visible Latin-1 bytes map to themselves, others to code points from 256."""
    extra_code_points = count(256)
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(extra_code_points)
        )
        for byte in range(256)
    )


BYTE_ALPHABET = _build_byte_alphabet()
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(BYTE_ALPHABET)}


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def read_tokenizer(path: str) -> dict:
    """Read a tokenizer JSON file. Only the driver needs the file; tasks receive the lookup tables built from it."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        raise ValueError(f"{token!r} is no token of a byte-level vocabulary") from None
