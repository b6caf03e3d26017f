"""Vectorised 64-bit hashes of substrings, words and word n-grams."""

import numpy as np
import pyarrow as pa

from kerbwatch.llm.batches import byte_view, iter_chunk_bounds
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The golden ratio in 64-bit fixed point. It is odd, and therefore invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

# Number of symbols hashed per block, chosen so that the 64-bit prefix sums fit in the CPU cache.
BLOCK = 2**16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class PrefixHashes:
    """Polynomial prefix hashes (modulo 2**64) of a sequence, for hashing any substring in constant time."""

    def __init__(self, base: int = HASH_BASE):
        self.base = base
        self.powers = self.inverses = self.sums = np.empty(0, np.uint64)

    def load(self, symbols: np.ndarray) -> "PrefixHashes":
        """Compute the prefix hashes of a new sequence, reusing cached powers of the base."""
        size = len(symbols)
        if size >= len(self.powers):
            self.powers = np.cumprod(np.full(size + 1, self.base, np.uint64))
            factors = np.full(size + 1, pow(self.base, -1, 2**64), np.uint64)
            factors[0] = 1
            self.inverses = np.cumprod(factors)
        self.sums = np.zeros(size + 1, np.uint64)
        terms = np.add(symbols, np.uint64(1), out=self.sums[1:])
        terms *= self.powers[:size]
        np.cumsum(terms, out=terms)
        return self

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each substring ``[start, end)``."""
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def sliding(self, width: int) -> np.ndarray:
        """Return the hashes of all substrings of length ``width``, from left to right."""
        differences = self.sums[width:] - self.sums[:-width]
        return differences * self.inverses[: len(differences)]

    def of_strings(self, strings: pa.Array) -> np.ndarray:
        """Return the hash of each string, finalised with :func:`mix64`."""
        data, offsets = byte_view(strings)
        hashes = np.empty(len(strings), np.uint64)
        for start, end in iter_chunk_bounds(offsets, BLOCK):
            local_offsets = offsets[start : end + 1] - offsets[start]
            self.load(data[offsets[start] : offsets[end]])
            hashes[start:end] = mix64(
                self.between(local_offsets[:-1], local_offsets[1:])
            )
        return hashes
