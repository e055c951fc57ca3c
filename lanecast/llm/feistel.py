"""A keyed permutation of any finite set of values, built from a Feistel network."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A keyed, format-preserving permutation. Set ``backward`` to apply its inverse."""

    key: bytes = field(repr=False)
    backward: bool = False

    def of_number(self, number: int, size: int, tweak: str) -> int:
        """Permute a number in ``[0, size)``. Each ``tweak`` gives an independent permutation.

        The network defines a secret cyclic order and each number maps to its successor, so no
        value is ever its own pseudonym.
        """
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{size:x}:".encode()
        )
        radix = math.isqrt(size - 1) + 1
        byte_width = radix.bit_length() // 8 + 1

        def hash_round(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_idx]) + half.to_bytes(byte_width))
            return int.from_bytes(state.digest(byte_width + 8))

        def cycle_walk(value: int, inverse: bool) -> int:
            # The network permutes [0, radix**2), so reapply it until the result is below size.
            while True:
                left, right = divmod(value, radix)
                for i in range(_ROUNDS):
                    if inverse:
                        left, right = (
                            right - hash_round(_ROUNDS - 1 - i, left)
                        ) % radix, left
                    else:
                        left, right = right, (left + hash_round(i, right)) % radix
                if (value := left * radix + right) < size:
                    return value

        return cycle_walk(
            (cycle_walk(number, False) + (-1 if self.backward else 1)) % size, True
        )

    def of_choices(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a tuple as a mixed-radix number, with one alphabet per position."""
        number = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(value)
        number = self.of_number(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
