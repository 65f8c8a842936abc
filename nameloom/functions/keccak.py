"""Vectorized Keccak-256 for Arrow batches.

Spark has no built-in Keccak, and ``hashlib.sha3_256`` uses different padding. This implements the FIPS 202 sponge
with the original Keccak padding. The state of ``n`` messages is a ``(25, n)`` array with lane ``(x, y)`` in row
``5y + x``, so each permutation step is a single NumPy operation across all messages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RATE_BYTES = 136
_RATE_LANES = _RATE_BYTES // 8
# Number of messages permuted together, small enough for their state to fit in the CPU cache.
_CHUNK_SIZE = 1024


def _iota_constants() -> np.ndarray:
    constants, lfsr = [0] * 24, 1
    for position in range(24 * 7):
        constants[position // 7] |= (lfsr & 1) << (2 ** (position % 7) - 1)
        lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
    return np.array(constants, np.uint64)


def _rho_pi_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the source lane and rotation offset of each destination lane for the rho and pi steps."""
    source_lanes = np.zeros(25, np.intp)
    rotations = np.zeros((25, 1), np.uint64)
    x, y = 1, 0
    for step in range(1, 25):
        lane = 5 * y + x
        x, y = y, (2 * x + 3 * y) % 5
        source_lanes[5 * y + x], rotations[5 * y + x] = (
            lane,
            step * (step + 1) // 2 % 64,
        )
    return source_lanes, rotations


_IOTA = _iota_constants()
_ORIGIN, _ROTATE_LEFT = _rho_pi_tables()
_ROTATE_RIGHT = (64 - _ROTATE_LEFT) % 64
_PREVIOUS, _NEXT, _AFTER_NEXT = ((np.arange(5) + shift) % 5 for shift in (-1, 1, 2))


def _permute(state: np.ndarray) -> np.ndarray:
    planes = state.reshape(5, 5, -1)
    for round_constant in _IOTA:
        parity = np.bitwise_xor.reduce(planes, axis=0)
        planes ^= parity[_PREVIOUS] ^ ((parity << 1) | (parity >> 63))[_NEXT]
        lanes = planes.reshape(25, -1)[_ORIGIN]
        planes = ((lanes << _ROTATE_LEFT) | (lanes >> _ROTATE_RIGHT)).reshape(5, 5, -1)
        planes ^= ~planes.take(_NEXT, axis=1) & planes.take(_AFTER_NEXT, axis=1)
        planes[0, 0] ^= round_constant
    return planes.reshape(25, -1)


def _pad_messages(messages: pa.Array, domain: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad the messages and return their blocks (one row of lanes each) and each message's starting block offset."""
    paddings = pa.array(
        [
            (domain | 0x80 << 8 * (size - 1)).to_bytes(size, "little")
            for size in range(_RATE_BYTES, 0, -1)
        ],
        messages.type,
    )
    full_blocks, remainder = np.divmod(
        pc.binary_length(messages).to_numpy(), _RATE_BYTES
    )
    padded = pc.binary_join_element_wise(
        messages, paddings.take(remainder), pa.scalar(b"", messages.type)
    )
    offsets = np.concatenate([[0], np.cumsum(full_blocks + 1)])
    lanes = np.frombuffer(padded.buffers()[2], "<u8", count=offsets[-1] * _RATE_LANES)
    return lanes.reshape(-1, _RATE_LANES), offsets


def keccak_digests(messages: pa.Array, domain: int = 0x01) -> np.ndarray:
    """Hash ``n`` non-null binary values into an ``(n, 32)`` byte array. Pass ``domain=0x06`` for SHA3-256."""
    blocks, offsets = _pad_messages(messages, domain)
    digests = np.empty((len(messages), 4), "<u8")
    # A chunk needs one iteration per block of its longest message, so sort by length to group long messages.
    sorted_idx = np.argsort(np.diff(offsets), kind="stable")
    for chunk_start in range(0, len(messages), _CHUNK_SIZE):
        active_rows = sorted_idx[chunk_start : chunk_start + _CHUNK_SIZE]
        state = np.zeros((25, len(active_rows)), np.uint64)
        block_idx = offsets[active_rows]
        while len(active_rows):
            state[:_RATE_LANES] ^= blocks[block_idx].T
            state = _permute(state)
            digests[active_rows] = state[:4].T
            has_more = block_idx + 1 < offsets[active_rows + 1]
            active_rows = active_rows[has_more]
            state = state.compress(has_more, axis=1)
            block_idx = block_idx[has_more] + 1
    return digests.view(np.uint8)
