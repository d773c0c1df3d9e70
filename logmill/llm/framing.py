"""TFRecord framing: a 64-bit length, its checksum, the payload, and the payload's checksum, all little-endian.

Checksums are masked CRC-32C. Python has no built-in implementation, so this one is vectorized across payloads. A CRC
is linear, so all blocks of all payloads can be checksummed independently, then shifted to their offsets and combined.
"""

import struct
from collections.abc import Sequence

import numpy as np

from logmill.llm.batches import sizes_to_offsets
from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The reflected Castagnoli polynomial and the TFRecord masking constant.
_CRC32C_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_HEAD, _TAIL = "<QI", "<I"
_BLOCK_BYTES = 128


class Framer:
    """Encodes and validates TFRecord frames. Each instance builds its own lookup tables, so create one per task."""

    def __init__(self):
        half_words = np.arange(1 << 16, dtype=np.uint32)
        self._low = _advance_crc(half_words, 32)
        self._high = _advance_crc(half_words << 16, 32)
        shifted_bytes = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        self._past_one_block = _advance_crc(shifted_bytes, 8 * _BLOCK_BYTES)
        self._preamble = _preamble()

    def frame(self, payloads: Sequence[bytes]) -> list[bytes]:
        """Encode each payload as a TFRecord frame."""
        length_crcs = self._masked(
            [len(payload).to_bytes(8, "little") for payload in payloads]
        )
        return [
            b"".join(
                (
                    struct.pack(_HEAD, len(payload), length_crc),
                    payload,
                    struct.pack(_TAIL, payload_crc),
                )
            )
            for payload, length_crc, payload_crc in zip(
                payloads, length_crcs, self._masked(payloads)
            )
        ]

    def unframe(self, frames: Sequence[bytes]) -> list[bytes | None]:
        """Return the payload of each frame, or ``None`` if its length or either checksum is invalid."""
        payloads = [
            frame[struct.calcsize(_HEAD) : -struct.calcsize(_TAIL)] for frame in frames
        ]
        expected_frames = self.frame(payloads)
        return [
            payload if frame == expected else None
            for payload, frame, expected in zip(payloads, frames, expected_frames)
        ]

    def crc32c(self, messages: Sequence[bytes]) -> np.ndarray:
        """Return the unmasked CRC-32C of each message."""
        # Zeros before the preamble do not affect the CRC, so left-pad each message to a multiple of the block size.
        padded = [
            bytes(-(len(message) + 4) % _BLOCK_BYTES) + self._preamble + message
            for message in messages
        ]
        blocks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _BLOCK_BYTES // 4)
        crcs = np.zeros(len(blocks), np.uint32)
        for words in blocks.T:
            crcs ^= words
            crcs = self._low.take(crcs & 0xFFFF) ^ self._high.take(crcs >> 16)

        offsets = sizes_to_offsets([len(message) // _BLOCK_BYTES for message in padded])
        remaining_blocks = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(blocks)) - 1
        )
        shift_table = self._past_one_block
        while remaining_blocks.any():
            crcs = np.where(
                remaining_blocks & 1, _apply_lookup_table(shift_table, crcs), crcs
            )
            remaining_blocks = remaining_blocks >> 1
            shift_table = _apply_lookup_table(shift_table, shift_table)
        return ~np.bitwise_xor.reduceat(crcs, offsets[:-1])

    def _masked(self, messages: Sequence[bytes]) -> list[int]:
        crcs = self.crc32c(messages)
        return (((crcs >> 15) | (crcs << 17)) + np.uint32(_MASK_DELTA)).tolist()


def _advance_crc(registers: np.ndarray, zero_bits: int) -> np.ndarray:
    for _ in range(zero_bits):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(_CRC32C_POLYNOMIAL))
    return registers


def _apply_lookup_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Apply a linear map to the registers, using one lookup table row for each of their four bytes."""
    return np.bitwise_xor.reduce(
        [table[byte].take((registers >> 8 * byte) & 0xFF) for byte in range(4)]
    )


def _preamble() -> bytes:
    """Return the four bytes that advance a zeroed register to the CRC-32C initial value of all ones."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _CRC32C_POLYNOMIAL) << 1 | 1
            if register >> 31
            else register << 1
        )
    return register.to_bytes(4, "little")
