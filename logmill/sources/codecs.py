"""Stream text from a compressed log file. Arrow does the decompression; this module only handles the framing.

A large file can also be read in *splits*, each defined by a start and end offset. For LZ4 and Snappy these are
offsets of compressed blocks; for all other files they are offsets into the uncompressed text.
"""

import re
import struct
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import xxhash

CORRUPTION_ERRORS = (OSError, pa.ArrowInvalid)

_CHUNK_BYTES = 4 * 1024 * 1024
_STANDARD_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zstd": "zstd"}
# With these codecs, each split must decompress all preceding data again, so splits are larger by this factor.
_STREAM_SPLIT_FACTOR = 64

# lz4-java's block header: magic, method and level, compressed size, uncompressed size, checksum.
_LZ4_HEADER_FORMAT = "<8sBIII"
_LZ4_MAGIC = b"LZ4Block"
_LZ4_METHOD_RAW = 0x10
_LZ4_MAX_BLOCK_BYTES = 32 * 1024 * 1024
# The checksum is the low 28 bits of the XXH32 hash of the uncompressed bytes, using this seed.
_LZ4_SEED = 0x9747B28C
_LZ4_CHECKSUM_BITS = 0x0FFFFFFF
# snappy-java's stream header: magic, then two version numbers.
_SNAPPY_MAGIC = b"\x82SNAPPY\x00"
_SNAPPY_HEADER_BYTES = 16


def decompress(name: str, file: pa.NativeFile) -> Iterator[bytes]:
    """Yield decompressed chunks, choosing the codec by extension. Corrupt data raises one of :data:`CORRUPTION_ERRORS`."""
    return (decode() for _, decode in _blocks(name, file, 0))


def find_split_offsets(
    name: str, file: pa.NativeFile, split_bytes: int
) -> Iterator[int]:
    """Yield the start offset of each split after the first."""
    if _suffix(name) not in (*_STANDARD_CODECS, ".lz4", ".snappy", ".lzf"):
        yield from range(split_bytes, file.size(), split_bytes)
        return
    start = 0
    step = split_bytes * (
        _STREAM_SPLIT_FACTOR if _suffix(name) in _STANDARD_CODECS else 1
    )
    for offset, _ in _blocks(name, file, 0):
        if offset >= start + step:
            yield (start := offset)


def read_split_lines(
    name: str, file: pa.NativeFile, start: int, end: int | None, separator: bytes | None
) -> list[bytes]:
    """Read the lines of a split, so that each line in the file belongs to exactly one split.

    Every split but the first skips past its first line delimiter, and each reads through the first one after its end.
    """
    return _split_lines(read_split_text(name, file, start, end, separator), separator)


def read_split_text(
    name: str, file: pa.NativeFile, start: int, end: int | None, separator: bytes | None
) -> bytes:
    """Read the same lines as :func:`read_split_lines` as a single byte string."""
    delimiter_pattern = re.compile(
        re.escape(separator) if separator else rb"\r\n|\r|\n"
    )
    uses_text_offsets = _suffix(name) not in (".lz4", ".snappy")
    text, split_length = bytearray(), None
    for offset, decode in _blocks(name, file, start):
        if split_length is None and end is not None and offset >= end:
            split_length = end - start if uses_text_offsets else len(text)
        if split_length is not None and delimiter_pattern.search(
            text, split_length, len(text) - 1
        ):
            break
        text += decode()
    if split_length is None:
        split_length = (
            end - start if uses_text_offsets and end is not None else len(text)
        )

    def find_next_line_start(position: int) -> int:
        return (
            match.end()
            if (match := delimiter_pattern.search(text, position))
            else len(text)
        )

    first_line_start = (
        find_next_line_start(0) if start else len(BOM_UTF8) * text.startswith(BOM_UTF8)
    )
    return bytes(
        memoryview(text)[first_line_start : find_next_line_start(split_length)]
    )


def chunks_to_lines(
    chunks: Iterable[bytes], separator: bytes | None
) -> Iterator[list[bytes]]:
    """Yield batches of complete lines from chunks that may end mid-line, stripping any leading byte-order mark."""
    return (
        _split_lines(text, separator)
        for text in align_chunks_to_lines(chunks, separator)
    )


def align_chunks_to_lines(
    chunks: Iterable[bytes], separator: bytes | None
) -> Iterator[bytes]:
    """Yield the same batches as :func:`chunks_to_lines`, each as a single byte string."""
    pending, at_start = bytearray(), True
    for chunk in chunks:
        pending += chunk
        if len(pending) >= _CHUNK_BYTES:
            text = bytes(pending).removeprefix(BOM_UTF8 if at_start else b"")
            end = _find_last_line_boundary(text, separator)
            pending, at_start = bytearray(text[end:]), False
            yield text[:end]
    yield bytes(pending).removeprefix(BOM_UTF8 if at_start else b"")


def _split_lines(text: bytes, separator: bytes | None) -> list[bytes]:
    if separator is None:
        return text.splitlines()
    lines = text.split(separator)
    return lines if lines[-1] else lines[:-1]


def _find_last_line_boundary(text: bytes, separator: bytes | None) -> int:
    """Return the offset after the last complete line. By default a trailing CR is ignored, as it may start a CRLF."""
    if separator is not None:
        return len(text) - len(text.split(separator)[-1])
    return max(text.rfind(b"\n"), text.rfind(b"\r", 0, -1)) + 1


def _suffix(name: str) -> str:
    return name[name.rfind(".") :]


def _blocks(
    name: str, file: pa.NativeFile, start: int
) -> Iterator[tuple[int, Callable[[], bytes]]]:
    """Yield each block's offset and a function that decodes it, beginning at the split offset ``start``."""
    suffix = _suffix(name)
    if suffix == ".lzf":
        raise OSError(
            "the lzf codec is not supported; use zstd, lz4, snappy, gzip or bzip2"
        )
    position = 0 if suffix in _STANDARD_CODECS else start
    file.seek(position)
    stream = pa.input_stream(
        file, _STANDARD_CODECS.get(suffix), buffer_size=min(file.size(), _CHUNK_BYTES)
    )
    blocks = {".lz4": _iter_lz4_blocks, ".snappy": _iter_snappy_blocks}.get(
        suffix, _iter_text_blocks
    )(stream, position)
    return (block for block in blocks if block[0] >= start)


def _iter_text_blocks(
    stream: pa.NativeFile, offset: int
) -> Iterator[tuple[int, Callable[[], bytes]]]:
    # Arrow's ``read`` leaks its buffer on failure, which would happen for every corrupt file.
    buffer = pa.allocate_buffer(_CHUNK_BYTES)
    while bytes_read := stream.readinto(buffer):
        yield offset, partial(bytes, buffer[:bytes_read].to_pybytes())
        offset += bytes_read


def _iter_lz4_blocks(
    stream: pa.NativeFile, offset: int
) -> Iterator[tuple[int, Callable[[], bytes]]]:
    codec = pa.Codec("lz4_raw")
    header_bytes = struct.calcsize(_LZ4_HEADER_FORMAT)

    def decode(
        block: bytes, token: int, uncompressed_size: int, checksum: int
    ) -> bytes:
        text = (
            block
            if token & 0xF0 == _LZ4_METHOD_RAW
            else codec.decompress(block, uncompressed_size, asbytes=True)
        )
        actual_checksum = (
            xxhash.xxh32_intdigest(text, _LZ4_SEED) & _LZ4_CHECKSUM_BITS if text else 0
        )
        if (len(text), actual_checksum) != (uncompressed_size, checksum):
            raise OSError("an LZ4 block does not match its checksum")
        return text

    while first_byte := stream.read(1):
        magic, token, compressed_size, uncompressed_size, checksum = struct.unpack(
            _LZ4_HEADER_FORMAT, first_byte + _read_exactly(stream, header_bytes - 1)
        )
        if (
            magic != _LZ4_MAGIC
            or max(uncompressed_size, compressed_size) > _LZ4_MAX_BLOCK_BYTES
        ):
            raise OSError("not an LZ4 block stream")
        yield offset, partial(
            decode,
            _read_exactly(stream, compressed_size),
            token,
            uncompressed_size,
            checksum,
        )
        offset += header_bytes + compressed_size


def _iter_snappy_blocks(
    stream: pa.NativeFile, offset: int
) -> Iterator[tuple[int, Callable[[], bytes]]]:
    codec = pa.Codec("snappy")
    while first_byte := stream.read(1):
        length_prefix = first_byte + _read_exactly(stream, 3)
        # A stream header appears at offset 0, and in place of a length prefix wherever streams were concatenated.
        if offset == 0 or _SNAPPY_MAGIC.startswith(length_prefix):
            if not (
                length_prefix
                + _read_exactly(stream, _SNAPPY_HEADER_BYTES - len(length_prefix))
            ).startswith(_SNAPPY_MAGIC):
                raise OSError("not a Snappy stream")
            offset += _SNAPPY_HEADER_BYTES
            continue
        block = _read_exactly(stream, int.from_bytes(length_prefix, "big"))
        yield offset, partial(
            codec.decompress, block, _snappy_uncompressed_size(block), asbytes=True
        )
        offset += len(length_prefix) + len(block)


def _snappy_uncompressed_size(block: bytes) -> int:
    """Decode the uncompressed size from the varint at the start of a Snappy block."""
    size = 0
    for index, byte in enumerate(block[:5]):
        size |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return size
    raise OSError("damaged Snappy block")


def _read_exactly(stream: pa.NativeFile, num_bytes: int) -> bytes:
    data = stream.read(num_bytes)
    if len(data) < num_bytes:
        raise OSError("the file is cut off")
    return data
