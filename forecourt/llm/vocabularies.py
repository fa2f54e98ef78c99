"""Tokenizer files in the JSON format of the `tokenizers` library."""

import os
from pathlib import Path

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_OF_BYTE = {
    byte: 0x100 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in SYMBOL_OF_BYTE.items()}


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Its contents are shipped with the job, so only the submitting machine needs the file."""
    return Path(path).read_text(encoding="utf-8")
