"""Parity sketches of shingle sets, and the executor-side matching that uses them.

Every shingle flips one bit of its document's sketch. Shared shingles cancel out when two sketches
are XORed, so their Hamming distance is at most the size of the sets' symmetric difference. Sets that
meet the similarity threshold differ in at most d shingles, so their sketches differ in at most d blocks:
among any d + 1 blocks, at least one is equal.

A block holds only a few shingles, so it must be very wide to avoid collisions between unrelated
documents. It has a bit for every hash value and is never materialized: the join key is the XOR of the
positions of its set bits, and distances are computed after folding it to 64 bits, which can only lower them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kerbwatch.llm.batches import (
    Batches,
    group_offsets,
    list_array,
    sizes_to_offsets,
    split_batches_by_bytes,
    rebatch_by_group,
)
from kerbwatch.llm.hashing import PrefixHashes, mix64
from kerbwatch.llm.words import tokenize_on_whitespace
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Extra blocks beyond the d + 1 required by the pigeonhole principle: a fraction of d, plus a constant.
# They let a document exclude its most frequent blocks, such as boilerplate, from the join.
SPARE_FRACTION = 0.25
SPARE_BLOCKS = 4

# The low bits of a block's join key encode its size band.
BAND_MASK = 63

SKETCH_SCHEMA = "doc_id long, n_shingles long, spare long, blocks array<long>"
LINK_SCHEMA = "doc_id long, other_id long"


def size_band(size: int) -> int:
    """Return the upper bound of the size band containing ``size``; bounds grow by a factor of 1.5."""
    upper_bound = 8
    while upper_bound < size:
        upper_bound += upper_bound // 2
    return upper_bound


@dataclass(frozen=True)
class ParitySketcher:
    """Builds and compares sketches for shingles of ``shingle_words`` words at a Jaccard similarity ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def allowed_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def largest_partner(self, size: int) -> int:
        """Return the size of the largest set that can match a set of this size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def bands(self, size: int) -> list[int]:
        """Return a set's own size band, followed by the bands of any larger sets it could match.

        A pair is compared in the band of the larger set.
        """
        bands = [size_band(size)]
        while bands[-1] < self.largest_partner(size):
            bands.append(size_band(bands[-1] + 1))
        return bands

    def _xor_by_block(
        self, shingles: np.ndarray, band: int, values: np.ndarray
    ) -> np.ndarray:
        n_blocks = (
            math.ceil(self.allowed_difference(2 * band) * (1 + SPARE_FRACTION))
            + 1
            + SPARE_BLOCKS
        )
        blocks = np.zeros(n_blocks, np.uint64)
        np.bitwise_xor.at(
            blocks, ((shingles >> 32) * n_blocks >> 32).view(np.int64), values
        )
        return blocks

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the folded 64-bit blocks of a set of hashed shingles; ``band`` determines the block count."""
        return self._xor_by_block(shingles, band, np.uint64(1) << (shingles & 63))

    def hashed_shingles(
        self, texts: pa.Array, hashes: PrefixHashes
    ) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each text."""
        words = tokenize_on_whitespace(texts)
        hashes.load(hashes.of_strings(words.values))
        ngram_hashes = mix64(hashes.sliding(self.shingle_words))
        text_hashes = mix64(hashes.between(words.offsets[:-1], words.offsets[1:]))
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            if end - start < self.shingle_words:
                yield text_hashes[row : row + (end > start)]
            else:
                shingles = np.sort(ngram_hashes[start : end - self.shingle_words + 1])
                yield np.concatenate(
                    (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
                )

    def exact_shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles of a text that has at least one word."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def _join_keys(
        self, shingles: np.ndarray, band: int, tag_cache: dict
    ) -> tuple[int, np.ndarray]:
        """Drop empty blocks up to the spare budget; return the unused budget and the remaining blocks' join keys."""
        if not (size := len(shingles)):
            return 0, shingles
        blocks = self._xor_by_block(shingles, band, shingles)
        n_spare = (
            len(blocks)
            - 1
            - self.allowed_difference(size + min(band, self.largest_partner(size)))
        )
        if band not in tag_cache:
            tag_cache[band] = mix64(
                np.arange(len(blocks), dtype=np.uint64) + np.uint64(band << 32)
            )
        dropped = np.flatnonzero(blocks == 0)[:n_spare]
        keep_mask = np.ones(len(blocks), bool)
        keep_mask[dropped] = False
        return (
            n_spare - len(dropped),
            ((blocks ^ tag_cache[band]) | BAND_MASK)[keep_mask]
            - (band * band).bit_length(),
        )

    def list_sketches(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Emit one row per document and band, with its blocks tagged by band and position."""
        hashes, tag_cache = PrefixHashes(), {}
        for batch in split_batches_by_bytes(batches):
            doc_shingles = zip(
                batch["doc_id"].to_pylist(), self.hashed_shingles(batch["text"], hashes)
            )
            rows = [
                (doc_id, len(shingles), *self._join_keys(shingles, band, tag_cache))
                for doc_id, shingles in doc_shingles
                for band in self.bands(len(shingles))
            ]
            *scalar_columns, keys = map(list, zip(*rows))
            blocks = list_array(
                np.concatenate(keys).view(np.int64),
                sizes_to_offsets(list(map(len, keys))),
            )
            yield pa.record_batch(
                [*scalar_columns, blocks], ["doc_id", "n_shingles", "spare", "blocks"]
            )

    def _connect(
        self,
        shingle_sets: list[np.ndarray],
        texts: pa.Array,
        labels: np.ndarray,
        n_probes: int,
    ) -> None:
        """Merge the components of matching documents in place, keeping the smallest label.

        Only pairs that include one of the first ``n_probes`` documents are considered. Documents that
        already share a label are not compared, so a group of duplicates takes linear time.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bands = [self.bands(size) for size in sizes.tolist()]
        for band in {doc_bands[0] for doc_bands in bands}:
            members = np.flatnonzero([band in doc_bands for doc_bands in bands])
            sketches = np.stack(
                [self.sketch(shingle_sets[member], band) for member in members]
            )
            for position, probe in enumerate(members[members < n_probes]):
                other_positions = position + np.flatnonzero(
                    labels[members[position:]] != labels[probe]
                )
                distances = np.bitwise_count(
                    sketches[other_positions] ^ sketches[position]
                ).sum(axis=1)
                max_distances = self.allowed_difference(
                    sizes[members[other_positions]] + sizes[probe]
                )
                candidates = members[other_positions[distances <= max_distances]]
                probe_set = (
                    self.exact_shingles(texts[probe].as_py())
                    if len(candidates)
                    else set()
                )
                while len(candidates):
                    candidate_set = self.exact_shingles(texts[candidates[0]].as_py())
                    if len(probe_set ^ candidate_set) <= self.allowed_difference(
                        len(probe_set) + len(candidate_set)
                    ):
                        min_label, max_label = sorted(
                            (labels[probe], labels[candidates[0]])
                        )
                        labels[labels == max_label] = min_label
                    candidates = candidates[1:][labels[candidates[1:]] != labels[probe]]

    def link_tiles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield edges spanning each tile's connected components, comparing ``side`` 0 with all of its documents."""
        hashes = PrefixHashes()
        for batch in rebatch_by_group(split_batches_by_bytes(batches), ["tile"]):
            shingle_sets = [
                shingles
                for chunk in split_batches_by_bytes([batch])
                for shingles in self.hashed_shingles(chunk["text"], hashes)
            ]
            texts = batch["text"].cast(pa.large_binary())
            is_probe = batch["side"].to_numpy() == 0
            initial_labels = batch["label"].to_numpy()
            labels = initial_labels.copy()
            for start, end in pairwise(group_offsets(batch, ["tile"])):
                self._connect(
                    shingle_sets[start:end],
                    texts[start:end],
                    labels[start:end],
                    is_probe[start:end].sum(),
                )
            yield pa.record_batch(
                {"doc_id": initial_labels, "other_id": labels}
            ).filter(initial_labels != labels)
