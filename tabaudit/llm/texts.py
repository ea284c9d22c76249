"""Small helpers for vectorized work on whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BLOCK_BYTES = 1_000_000


def utf8_blocks(texts: Iterable[str | None], block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, in blocks of about ``block_bytes``; a null text is empty.

    A longer text gets a block of its own, so what a block's words take in memory stays
    bounded by the longest text.
    """
    return blocks((text.encode() if isinstance(text, str) else b"" for text in texts), block_bytes)


def arrow_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The same from an Arrow array, of which no more than a block is ever copied."""
    return blocks((b"" if (data := text.as_buffer()) is None else data.to_pybytes() for text in texts), block_bytes)


def blocks(parts: Iterable[bytes], block_bytes: int) -> Iterator[list[bytes]]:
    block, size = [], 0
    for data in parts:
        if block and size + len(data) > block_bytes:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data)
    if block:
        yield block
