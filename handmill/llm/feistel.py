"""Keyed permutation of any integer range, using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002, with
keyed BLAKE2b as the round function. It is not one of the certified FF1 modes.
"""

import math
import string
from hashlib import blake2b

_ROUNDS = 10
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# This chunk size keeps each Feistel half well below the round function's 512-bit output.
_CHUNK_CHARS = 64


class FeistelCipher:
    """Format-preserving cipher with one permutation per key and `tweak`; `backwards` decrypts."""

    def __init__(self, key: bytes, backwards: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = blake2b(key).digest()
        self._backwards = backwards

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Apply the keyed permutation of `range(size)` to `value`."""
        modulus = math.isqrt(size - 1) + 1
        left, right = divmod(value, modulus)

        def round_function(round_index: int, half: int) -> int:
            message = f"{size} {round_index} {half} {tweak}".encode()
            return int.from_bytes(blake2b(message, key=self._key).digest())

        # Cycle walking: the network permutes range(modulus ** 2), so repeat until below `size`.
        while True:
            if self._backwards:
                for round_index in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if left * modulus + right < size:
                return left * modulus + right

    def permute_text(
        self, text: str, tweak: str, alphabets: tuple[str, ...] = _ALPHABETS
    ) -> str:
        """Permute each chunk of `text` as a mixed-radix integer, preserving its format.

        Each character maps into its own alphabet; characters outside `alphabets` are unchanged.
        """
        alphabet_by_char = {
            char: alphabet for alphabet in alphabets for char in alphabet
        }
        chars = list(text)
        positions = [pos for pos, char in enumerate(text) if char in alphabet_by_char]
        for chunk_start in range(0, len(positions), _CHUNK_CHARS):
            chunk_positions = positions[chunk_start : chunk_start + _CHUNK_CHARS]
            value, size = 0, 1
            for pos in chunk_positions:
                alphabet = alphabet_by_char[text[pos]]
                value = value * len(alphabet) + alphabet.index(text[pos])
                size *= len(alphabet)
            value = self.permute(value, size, f"{chunk_start} {tweak}")
            for pos in reversed(chunk_positions):
                alphabet = alphabet_by_char[text[pos]]
                value, digit = divmod(value, len(alphabet))
                chars[pos] = alphabet[digit]
        return "".join(chars)
