"""Pure-Python, non-vectorized implementations of Keccak-256 and name hashing, independent of the library."""

from functools import cache

ROOT_NODE = "0x" + "0" * 64
ZERO_ADDRESS = "0x" + "0" * 40
_MASK = 2**64 - 1


def _rotate_left(lane, shift):
    return (lane << shift % 64 | lane >> -shift % 64) & _MASK


def _keccak_permute(state):
    lfsr = 1
    for _ in range(24):
        parities = [
            state[x] ^ state[x + 5] ^ state[x + 10] ^ state[x + 15] ^ state[x + 20]
            for x in range(5)
        ]
        theta_effect = [
            parities[x - 1] ^ _rotate_left(parities[(x + 1) % 5], 1) for x in range(5)
        ]
        state = [lane ^ theta_effect[index % 5] for index, lane in enumerate(state)]
        x, y, current_lane = 1, 0, state[1]
        for t in range(24):
            x, y = y, (2 * x + 3 * y) % 5
            current_lane, state[x + 5 * y] = state[x + 5 * y], _rotate_left(
                current_lane, (t + 1) * (t + 2) // 2
            )
        state = [
            state[y + x] ^ ~state[y + (x + 1) % 5] & state[y + (x + 2) % 5]
            for y in range(0, 25, 5)
            for x in range(5)
        ]
        for bit in range(7):
            lfsr = (lfsr << 1 ^ (lfsr >> 7) * 0x71) % 256
            state[0] ^= (lfsr >> 1 & 1) << 2**bit - 1
    return state


@cache
def keccak(message: bytes) -> str:
    padded = bytearray(message + b"\x01" + bytes(-(len(message) + 1) % 136))
    padded[-1] |= 0x80
    state = [0] * 25
    for start in range(0, len(padded), 136):
        for index in range(17):
            state[index] ^= int.from_bytes(
                padded[start + 8 * index : start + 8 * index + 8], "little"
            )
        state = _keccak_permute(state)
    return "0x" + b"".join(lane.to_bytes(8, "little") for lane in state[:4]).hex()


def label_hash(label: str) -> str:
    return keccak(label.encode())


def child(parent: str, labelhash: str) -> str:
    return keccak(bytes.fromhex(parent[2:] + labelhash[2:]))


def compute_namehash(name: str) -> str | None:
    """Return the namehash of a dotted name after ASCII lowercasing, or None if any label is empty."""
    node = ROOT_NODE
    for label in reversed(name.encode().lower().split(b".")):
        if not label:
            return None
        node = child(node, keccak(label))
    return node


def compute_reverse_node(address: str) -> str:
    return compute_namehash(f"{address[2:]}.addr.reverse")
