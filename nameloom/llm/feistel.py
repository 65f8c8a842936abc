"""Keyed permutations over domains of any size, using a Feistel network with cycle walking.

Follows the construction in Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Permutations (or their inverses) derived from ``key``, one for each ``tweak`` and domain size."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to a different integer below ``domain_size``, unless the domain has only one element.

        The network defines a secret ordering of the domain, and each value maps to its successor in that ordering.
        Unlike plain encryption, this has no fixed points, which would otherwise be noticeable in small domains.
        """
        subkey = hmac.digest(self.key, f"{tweak}/{domain_size:x}".encode(), "sha256")
        rank = _cycle_walk(value, domain_size, subkey, backwards=False)
        return _cycle_walk(
            (rank + (-1 if self.inverse else 1)) % domain_size,
            domain_size,
            subkey,
            backwards=True,
        )

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, so that each position stays within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]


def _cycle_walk(value: int, domain_size: int, subkey: bytes, backwards: bool) -> int:
    """Apply the network over the smallest perfect square covering the domain, until the result is in the domain."""
    modulus = math.isqrt(domain_size - 1) + 1
    # Sixteen extra bytes make the modulo bias negligible.
    num_bytes = modulus.bit_length() // 8 + 17
    rounds, sign = (range(ROUNDS)[::-1], -1) if backwards else (range(ROUNDS), 1)
    while True:
        halves = list(divmod(value, modulus))
        for round_index in rounds:
            target = round_index % 2
            mask = hashlib.shake_256(
                subkey + bytes([round_index]) + halves[1 - target].to_bytes(num_bytes)
            ).digest(num_bytes)
            halves[target] = (halves[target] + sign * int.from_bytes(mask)) % modulus
        value = halves[0] * modulus + halves[1]
        if value < domain_size:
            return value
