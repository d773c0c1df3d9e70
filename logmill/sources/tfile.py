"""Read values from a Hadoop TFile, the container format of YARN aggregated logs.

A TFile consists of data blocks, followed by indexes and a trailer that points to the meta index. The trailer
is read first, so a truncated file is rejected before any value is returned.
"""

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

# Constants of Hadoop's block-compressed file format (BCFile).
_MAGIC = bytes.fromhex("d111d36891b5d7b639df414092bae150")
_TRAILER_BYTES = 8 + 4 + len(_MAGIC)
_DATA_INDEX = b"data:BCFile.index"


class Block(NamedTuple):
    """The compression codec, offset and sizes of a block."""

    codec: bytes
    offset: int
    stored_size: int
    size: int


class _Cursor:
    """Sequential reader for TFile primitives in a byte buffer."""

    def __init__(self, data: bytes):
        self._data, self._at = data, 0

    def at_end(self) -> bool:
        return self._at >= len(self._data)

    def take(self, num_bytes: int) -> bytes:
        start, self._at = self._at, self._at + num_bytes
        if not 0 <= start <= self._at <= len(self._data):
            raise OSError("damaged TFile: a length points outside its block")
        return self._data[start : self._at]

    def number(self) -> int:
        """Read a variable-length integer. The first byte encodes its width and most significant bits."""
        first_byte = int.from_bytes(self.take(1), "big", signed=True)
        if first_byte >= -32:
            return first_byte
        for lower_bound, bias, width in ((-72, 52, 1), (-104, 88, 2), (-120, 112, 3)):
            if first_byte >= lower_bound:
                return (first_byte + bias) << 8 * width | int.from_bytes(
                    self.take(width), "big"
                )
        return int.from_bytes(self.take(first_byte + 129), "big", signed=True)

    def string(self) -> bytes:
        return self.take(self.number())

    def block(self, codec: bytes) -> Block:
        return Block(codec, self.number(), self.number(), self.number())

    def value(self) -> bytes:
        """Read a chunk-encoded value. Every chunk except the last has a negated length prefix."""
        chunks = []
        while (length := self.number()) < 0:
            chunks.append(self.take(-length))
        return b"".join([*chunks, self.take(length)])


def list_data_blocks(file: pa.NativeFile) -> list[Block]:
    """List the data blocks in the file's index. Raise ``OSError`` if the file is corrupt."""
    index = _read_data_index(file)
    codec = index.string()
    return [index.block(codec) for _ in range(index.number())]


def read_values(file: pa.NativeFile, blocks: Iterable[Block]) -> Iterator[list[bytes]]:
    """Yield each block's entry values. Blocks are compressed independently, so a file can be split across tasks."""
    return (list(_iter_values(_open_block(file, block))) for block in blocks)


def _iter_values(cursor: _Cursor) -> Iterator[bytes]:
    while not cursor.at_end():
        cursor.string()
        yield cursor.value()


def _read_data_index(file: pa.NativeFile) -> _Cursor:
    end = file.size() - _TRAILER_BYTES
    trailer = file.read_at(_TRAILER_BYTES, end) if end >= 0 else b""
    if not trailer.endswith(_MAGIC):
        raise OSError("not a TFile, or cut off")
    start = int.from_bytes(trailer[:8], "big")
    meta_index = _open_block(file, Block(b"none", start, end - start, end - start))
    for _ in range(meta_index.number()):
        name = meta_index.string()
        block = meta_index.block(meta_index.string())
        if name == _DATA_INDEX:
            return _open_block(file, block)
    raise OSError("damaged TFile: it has no index of its data blocks")


def _open_block(file: pa.NativeFile, block: Block) -> _Cursor:
    if block.codec not in (b"none", b"gz"):
        raise OSError(
            f"TFile compression {block.codec.decode(errors='replace')!r} is not supported"
        )
    if not 0 <= block.offset <= block.offset + block.stored_size <= file.size():
        raise OSError("damaged TFile: a block lies outside the file")
    raw_bytes = file.read_at(block.stored_size, block.offset)
    try:
        content = zlib.decompress(raw_bytes) if block.codec == b"gz" else raw_bytes
    except zlib.error as error:
        raise OSError(f"damaged TFile: {error}") from error
    if len(content) != block.size:
        raise OSError("damaged TFile: a block has another size than the index says")
    return _Cursor(content)
