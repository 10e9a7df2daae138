"""Format-preserving encryption: keyed permutations of finite integer ranges and of strings."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network, with cycle walking as in Black and Rogaway (2002).

    Each ``tweak`` selects an independent permutation. ``inverse`` runs the network backwards.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(
        self,
        value: int,
        size: int,
        tweak: str,
        accept: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the accepted integers below ``size``. It must be one of them."""
        left_size = math.isqrt(size - 1) + 1
        sizes = left_size, -(-size // left_size)
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}/{size:x}".encode()
        )
        n_bytes = left_size.bit_length() // 8 + 16
        rounds = range(ROUNDS)[::-1] if self.inverse else range(ROUNDS)
        while True:
            halves = list(divmod(value, sizes[1]))
            for round_index in rounds:
                side = round_index % 2
                state = keyed_hash.copy()
                state.update(b"/%d/%x" % (round_index, halves[1 - side]))
                shift = int.from_bytes(state.digest(n_bytes))
                halves[side] = (
                    halves[side] + (-shift if self.inverse else shift)
                ) % sizes[side]
            value = halves[0] * sizes[1] + halves[1]
            if value < size and accept(value):
                return value

    def permute_symbols(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        accept: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Permute a sequence as one mixed-radix number, so each symbol stays in its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)

        def decode(number: int) -> list:
            decoded = []
            for alphabet in reversed(alphabets):
                number, digit = divmod(number, len(alphabet))
                decoded.append(alphabet[digit])
            return decoded[::-1]

        size = math.prod(map(len, alphabets))
        return decode(
            self.permute(value, size, tweak, lambda number: accept(decode(number)))
        )
