"""Keyed permutations of any finite domain, using a Feistel network with cycle walking.

See Black and Rogaway (2002). The round function is keyed SHAKE-256.
"""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = range(10)


@dataclass(frozen=True)
class Permutation:
    """Maps every value to its successor in a secret cyclic ordering of its domain.

    Unlike plain encryption, this has no fixed points, even in a domain of only two values.
    """

    secret: bytes = field(repr=False)
    step: int = 1

    def inverse(self) -> "Permutation":
        return Permutation(self.secret, -self.step)

    def of_number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer in ``[0, domain_size)``. Each ``tweak`` has its own ordering."""
        key = hmac.digest(self.secret, f"{tweak}/{domain_size}".encode(), "sha256")
        position = _cycle_walk(key, value, domain_size, ROUNDS)
        return _cycle_walk(
            key, (position + self.step) % domain_size, domain_size, ROUNDS[::-1]
        )

    def of_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Apply the permutation to a symbol sequence, preserving the alphabet at each position."""
        rank = 0
        for symbol, alphabet in zip(symbols, alphabets):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        rank = self.of_number(rank, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]


def _cycle_walk(key: bytes, value: int, domain_size: int, rounds: Sequence[int]) -> int:
    """Encrypt until the result is below ``domain_size``. Reverse ``rounds`` to decrypt."""
    half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    half_bytes = (half_bits + 7) // 8
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            round_hash = hashlib.shake_256(
                key + bytes([round_index]) + right.to_bytes(half_bytes, "big")
            )
            left, right = right, left ^ (
                int.from_bytes(round_hash.digest(half_bytes), "big") & mask
            )
        value = right << half_bits | left
        if value < domain_size:
            return value
