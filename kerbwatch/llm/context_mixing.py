"""Logistic context mixing based on Mahoney's PAQ compressors, vectorised over bytes.

Each byte is predicted bit by bit. Five predictors look up how often each bit followed their
context: the previous 1, 2, 3 or 4 bytes, or the current word prefix. A mixer sums their log-odds with
weights selected, or *gated*, by the observation counts of the two longest contexts. An adaptive
probability map (APM) then calibrates the result against the outcomes of similar past predictions.

Everything needed to score a byte is packed into one 64-bit *event*: the previous four bytes, the
byte itself, and a 24-bit hash of the word prefix. Identical events are aggregated and scored once.

Counts are keyed by the full context, so the tables grow with the text. Word prefixes collide only
if both their last four bytes and their hashes match.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from kerbwatch.llm.batches import byte_view, list_array, concat_ranges, run_offsets
from kerbwatch.llm.hashing import HASH_BASE, BLOCK, PrefixHashes
from kerbwatch.llm.words import Words
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

ORDERS = (1, 2, 3, 4)
MAX_ORDER = max(ORDERS)
TEXT_BITS = 8 * (MAX_ORDER + 1)
N_PREDICTORS = len(ORDERS) + 1
# The word context is the current word prefix, truncated to this many trailing bytes.
WORD_BYTES = 24

# Marks the end of a text and pads the context at its start; this byte never occurs in UTF-8.
END_OF_TEXT = 0xFF

PRIOR_COUNT = 0.3
EVIDENCE_LEVELS = 14
LEARNING_RATE = 0.1
MINIBATCH_EVENTS = 1024

# The APM has a knot at each integer logit within +/-MAX_LOGIT. Its prior, the mixer's prediction,
# has the weight of APM_PRIOR_WEIGHT observed bits.
MAX_LOGIT = 12
APM_PRIOR_WEIGHT = 200.0

SLOTS_PER_PRICE = 2


def _hash_word_contexts(block: np.ndarray, hashes: PrefixHashes) -> np.ndarray:
    """Hash each byte's word context, which begins at the word's start unless truncated to ``WORD_BYTES``."""
    starts = np.append(
        0, np.flatnonzero((block == ord(" ")) | (block == END_OF_TEXT)) + 1
    )
    sizes = np.diff(starts, append=len(block))
    prefix_sums = hashes.load(block).sums
    context_hashes = prefix_sums[:-1] - prefix_sums[starts].repeat(sizes)
    context_hashes *= hashes.inverses[starts].repeat(sizes)
    long_words = np.flatnonzero(sizes > WORD_BYTES)
    window_starts = concat_ranges(starts[long_words], sizes[long_words] - WORD_BYTES)
    context_hashes[window_starts + WORD_BYTES] = hashes.between(
        window_starts, window_starts + WORD_BYTES
    )
    return context_hashes


def iter_event_blocks(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of events for texts encoded as space-joined words followed by ``END_OF_TEXT``.

    Each block is paired with the offsets of all texts within its events.
    """
    joined = pc.binary_join(
        list_array(words.values.cast("binary"), words.offsets), b" "
    )
    data, offsets = byte_view(
        pc.binary_join_element_wise(
            bytes([END_OF_TEXT] * MAX_ORDER), joined, bytes([END_OF_TEXT]), b""
        )
    )
    padding = (offsets[:-1, None] + np.arange(MAX_ORDER)).ravel()
    hashes = PrefixHashes()
    for start in range(MAX_ORDER, len(data), BLOCK):
        context_start = max(0, start - WORD_BYTES)
        end = min(start + BLOCK, len(data))
        block = np.append(data[context_start:end], np.zeros(8, np.uint8))
        events = _hash_word_contexts(block, hashes)[
            start - context_start : end - context_start
        ]
        events &= 2**64 - 2**TEXT_BITS
        events |= np.ndarray(
            len(events), "<u8", block, start - context_start - MAX_ORDER, (1,)
        ) & (2**TEXT_BITS - 1)
        block_padding = padding[
            np.searchsorted(padding, start) : np.searchsorted(padding, end)
        ]
        events = np.delete(events, block_padding - start)
        yield events, offsets.clip(start, end) - start - np.searchsorted(
            block_padding, offsets
        )


def _iter_context_keys(
    events: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray | bool]]:
    """Yield each predictor's packed (context, byte) keys and whether each context is *short*.

    A short context has at most two bytes, so the alphabet size bounds the number of such contexts.
    """
    history = events & (2 ** (8 * MAX_ORDER) - 1)
    byte = events >> 8 * MAX_ORDER & 255
    for order in ORDERS:
        yield history >> 8 * (MAX_ORDER - order) << 8 | byte, order <= 2
    word_context = events >> TEXT_BITS << 8 * MAX_ORDER | history
    is_short = np.zeros(len(events), bool)
    for length in reversed(range(MAX_ORDER)):
        shift = 8 * (MAX_ORDER - 1 - length)
        preceding_byte = history >> shift & 255
        is_delimiter = (preceding_byte == ord(" ")) | (preceding_byte == END_OF_TEXT)
        word_context = np.where(
            is_delimiter, (history >> shift | END_OF_TEXT) << shift, word_context
        )
        is_short |= is_delimiter & (length <= 2)
    yield word_context << 8 | byte, is_short


ShortContextCounts = list[tuple[np.ndarray, np.ndarray]]


def count_short_contexts(events: np.ndarray, counts: np.ndarray) -> ShortContextCounts:
    """Return the distinct short-context keys and their counts for each predictor."""
    tables = []
    for keys, is_short in _iter_context_keys(events):
        short_mask = np.broadcast_to(is_short, keys.shape)
        unique_keys, key_indices = np.unique(keys[short_mask], return_inverse=True)
        tables.append(
            (
                unique_keys,
                np.bincount(key_indices, counts[short_mask], len(unique_keys)),
            )
        )
    return tables


class BitCounts(NamedTuple):
    """The eight bits of each event's byte: their ``values`` and their ``prefixes`` within the byte.

    ``same`` and ``other`` have shape (predictors, bits) and count how often the observed bit value and
    its complement followed each context.
    """

    values: np.ndarray
    prefixes: np.ndarray
    same: np.ndarray
    other: np.ndarray


class ContextCounts:
    """Next-bit counts per context. The input must include all events that share any of its long contexts.

    Each event adds ``byte_counts`` to its long fixed-order contexts and ``word_counts`` to its long
    word context.
    """

    def __init__(
        self,
        events: np.ndarray,
        byte_counts: np.ndarray,
        word_counts: np.ndarray,
        short_counts: ShortContextCounts,
    ):
        self._events, self._tables = events, []
        predictor_counts = [byte_counts] * len(ORDERS) + [word_counts]
        for (keys, is_short), counts, (short_keys, short_sums) in zip(
            _iter_context_keys(events), predictor_counts, short_counts
        ):
            unique_keys, key_indices = np.unique(
                np.concatenate((keys, short_keys)), return_inverse=True
            )
            key_counts = np.bincount(
                key_indices, np.concatenate((np.where(is_short, 0, counts), short_sums))
            )
            cumulative_counts = np.concatenate(([0], key_counts.cumsum()))
            # Count how often the context was followed by the first 0 to 8 bits of the key's byte.
            prefix_counts = np.empty((9, len(unique_keys)))
            for prefix_length in range(9):
                runs = run_offsets(unique_keys >> 8 - prefix_length)
                prefix_counts[prefix_length] = np.diff(cumulative_counts[runs]).repeat(
                    np.diff(runs)
                )
            self._tables.append((prefix_counts.T.copy(), key_indices))

    def bits_of(self, event_indices: np.ndarray) -> BitCounts:
        """Expand the events at the given indices into per-bit counts."""
        bytes_with_sentinel = (
            (self._events[event_indices] >> 8 * MAX_ORDER) & 255 | 256
        ).astype(np.int64)[:, None]
        prefixes = bytes_with_sentinel >> np.arange(8, 0, -1)
        values = bytes_with_sentinel >> np.arange(7, -1, -1) & 1
        prefix_counts = np.stack(
            [
                table.take(key_indices[event_indices], axis=0)
                for table, key_indices in self._tables
            ]
        )
        outcome_counts = (
            prefix_counts[..., 1:],
            prefix_counts[..., :-1] - prefix_counts[..., 1:],
        )
        same, other = (
            counts.astype(np.float32).reshape(N_PREDICTORS, -1)
            for counts in outcome_counts
        )
        return BitCounts(values.ravel(), prefixes.ravel(), same, other)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


@dataclass
class Mixer:
    """Gated mixer weights, plus the APM's counts of total bits and set bits at each knot."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full(
            (N_PREDICTORS, EVIDENCE_LEVELS**2), 1 / N_PREDICTORS, np.float32
        )
    )
    knots: np.ndarray = field(
        default_factory=lambda: np.zeros((2, 256 * (2 * MAX_LOGIT + 2)))
    )

    def _mix(self, bits: BitCounts, own_count: int) -> tuple[np.ndarray, ...]:
        """Return the per-predictor logits, gates and mixed logits, excluding each bit's ``own_count``."""
        same = bits.same - own_count
        signs = (2 * bits.values - 1).astype(np.float32)
        predictor_logits = signs * np.log(
            (same + PRIOR_COUNT) / (bits.other + PRIOR_COUNT)
        )
        levels = np.minimum(
            (np.frexp(same[-2:] + bits.other[-2:])[1] + 1) // 2, EVIDENCE_LEVELS - 1
        )
        gates = levels[0] * EVIDENCE_LEVELS + levels[1]
        logits = (self.weights.take(gates, axis=1) * predictor_logits).sum(axis=0)
        return predictor_logits, gates, logits.clip(-MAX_LOGIT, MAX_LOGIT)

    @staticmethod
    def _knots_around(
        bits: BitCounts, logits: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        floor_logits = np.floor(logits)
        knot = (
            bits.prefixes * (2 * MAX_LOGIT + 2)
            + floor_logits.astype(np.int64)
            + MAX_LOGIT
        )
        return [(knot, 1 - (logits - floor_logits)), (knot + 1, logits - floor_logits)]

    def learn(
        self, event_indices: np.ndarray, counts: np.ndarray, table: ContextCounts
    ) -> None:
        """Train the weights and APM on the given events in sequential minibatches, weighted by ``counts``.

        The table already includes these events, so leave-one-out counts are used to simulate unseen data.
        """
        sum_squared_gradients = np.ones(self.weights.shape)
        for start in range(0, len(event_indices), MINIBATCH_EVENTS):
            bits = table.bits_of(event_indices[start : start + MINIBATCH_EVENTS])
            sample_weights = counts[start : start + MINIBATCH_EVENTS].repeat(8)
            predictor_logits, gates, logits = self._mix(bits, own_count=1)
            errors = (bits.values - _sigmoid(logits)) * sample_weights
            gradients = np.stack(
                [
                    np.bincount(gates, errors * inputs, sum_squared_gradients.shape[1])
                    for inputs in predictor_logits
                ]
            )
            sum_squared_gradients += gradients**2
            self.weights += LEARNING_RATE * gradients / np.sqrt(sum_squared_gradients)
            for knot, knot_weight in self._knots_around(bits, logits):
                np.add.at(self.knots[0], knot, knot_weight * sample_weights)
                np.add.at(
                    self.knots[1], knot, knot_weight * sample_weights * bits.values
                )

    def prices(self, event_indices: np.ndarray, table: ContextCounts) -> np.ndarray:
        """Return the cost in bits of encoding the byte of each given event in the table."""
        bits = table.bits_of(event_indices)
        logits = self._mix(bits, own_count=0)[2]
        mixer_probs = _sigmoid(logits.astype(float))
        n_bits, n_ones = sum(
            self.knots.take(k, axis=1) * knot_weight
            for k, knot_weight in self._knots_around(bits, logits)
        )
        probs = (
            mixer_probs
            + (n_ones + APM_PRIOR_WEIGHT * mixer_probs) / (n_bits + APM_PRIOR_WEIGHT)
        ) / 2
        return (
            -np.log2(np.where(bits.values, probs, 1 - probs)).reshape(-1, 8).sum(axis=1)
        )


class EventCostTable:
    """Hash table of event coding costs. Collisions are chained, so frequent events should come first."""

    def __init__(self, events: np.ndarray, costs: np.ndarray):
        self._bits = (SLOTS_PER_PRICE * len(events) + 2).bit_length()
        self._end = len(events)
        # Every chain ends in a sentinel entry with a NaN cost.
        self._events = np.append(events, np.uint64(0))
        self._prices = np.append(costs, np.nan).astype(np.float32)
        self._firsts, self._nexts = (
            np.full(size, self._end, np.int32)
            for size in (2**self._bits, self._end + 1)
        )
        order = self._slots(events).argsort(kind="stable")
        slots = self._slots(events[order])
        heads = run_offsets(slots)[:-1]
        links = np.flatnonzero(slots[1:] == slots[:-1])
        self._firsts[slots[heads]], self._nexts[order[links]] = (
            order[heads],
            order[links + 1],
        )

    def _slots(self, events: np.ndarray) -> np.ndarray:
        return (events * np.uint64(HASH_BASE) >> (64 - self._bits)).view(np.int64)

    def of(self, events: np.ndarray) -> np.ndarray:
        """Return the cost of each event, or NaN if it is not in the table."""
        indices = self._firsts.take(self._slots(events), mode="wrap").astype(np.intp)
        misses = np.flatnonzero(self._events.take(indices, mode="wrap") != events)
        while misses.size:
            indices[misses] = next_indices = self._nexts[indices[misses]]
            misses = misses.compress(
                (self._events[next_indices] != events[misses])
                & (next_indices != self._end)
            )
        return self._prices.take(indices, mode="wrap")
