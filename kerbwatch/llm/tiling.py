"""Running Karp-Rabin greedy string tiling (Wise, 1993) of two sequences of words."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

MODULUS = 2**61 - 1
RADIX = 1_000_003


class Tile(NamedTuple):
    """A contiguous run of words common to both sequences. Tiles never overlap in either sequence."""

    item_start: int
    text_start: int
    length: int


def _iter_rolling_hashes(word_ids: list[int], size: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of each window of ``size`` unmarked words; marked words have id 0."""
    window_hash = 0
    run_length = 0
    outgoing_weight = pow(RADIX, size, MODULUS)
    for end, word_id in enumerate(word_ids):
        run_length = run_length + 1 if word_id else 0
        outgoing_id = word_ids[end - size] if run_length > size else 0
        window_hash = (
            (window_hash * RADIX + word_id - outgoing_id * outgoing_weight) % MODULUS
            if word_id
            else 0
        )
        if run_length >= size:
            yield end - size + 1, window_hash


def _find_maximal_matches(
    item: list[int], text: list[int], size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal unmarked matches of at least ``size`` words as ``(-length, item_start, text_start)``."""
    starts_by_hash = defaultdict(list)
    for item_start, window_hash in _iter_rolling_hashes(item, size):
        starts_by_hash[window_hash].append(item_start)
    for text_start, window_hash in (
        _iter_rolling_hashes(text, size) if starts_by_hash else ()
    ):
        for item_start in starts_by_hash.get(window_hash, ()):
            if 0 != item[item_start - 1] == text[text_start - 1]:
                continue
            length = 0
            while 0 != item[item_start + length] == text[text_start + length]:
                length += 1
            if length >= size:
                yield -length, item_start, text_start


def find_greedy_tiles(
    item_words: Sequence[str], text_words: Sequence[str], min_match: int
) -> list[Tile]:
    """Select non-overlapping matches of at least ``min_match`` words, longest first, then leftmost."""
    vocab = {word: word_id for word_id, word in enumerate(item_words, start=1)}
    # Words absent from the item count as marked. The trailing 0 is a sentinel that stops match extension.
    item, text = (
        [*(vocab.get(word, 0) for word in words), 0]
        for words in (item_words, text_words)
    )
    tiles = []
    size = max(min(len(item), len(text)), min_match + 1)
    while size > min_match:
        size = max(min_match, size // 2)
        heap = sorted(_find_maximal_matches(item, text, size))
        while heap:
            neg_length, item_start, text_start = heapq.heappop(heap)
            unmarked = [
                bool(item[item_start + offset] and text[text_start + offset])
                for offset in range(-neg_length)
            ]
            if all(unmarked):
                item[item_start : item_start - neg_length] = text[
                    text_start : text_start - neg_length
                ] = [0] * -neg_length
                tiles.append(Tile(item_start, text_start, -neg_length))
                continue
            for is_unmarked, run in groupby(range(len(unmarked)), unmarked.__getitem__):
                if is_unmarked and len(offsets := list(run)) >= size:
                    heapq.heappush(
                        heap,
                        (
                            -len(offsets),
                            item_start + offsets[0],
                            text_start + offsets[0],
                        ),
                    )
    return tiles
