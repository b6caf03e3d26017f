"""A NumPy text classifier: mean-pooled hashed subword embeddings followed by a linear softmax layer.

Implements Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Each word is
represented by itself and its character n-grams, so an out-of-vocabulary word, such as a misspelling,
shares most of its embeddings with similarly spelled words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbwatch.llm.batches import (
    byte_view,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_chunk_bounds,
)
from kerbwatch.llm.hashing import BLOCK, PrefixHashes, mix64
from kerbwatch.llm.words import Words, tokenize_without_punctuation
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer runs of characters are split into several words, so that every word fits in a block.
MAX_WORD_CHARS = 200

# The G statistic at which a bucket gets a quarter of the full learning rate, and the minimum
# relative rate at which a bucket is still trained.
EVIDENCE_SMOOTHING = 20.0
MIN_LEARNING_RATE = 0.01
SOFTMAX_LEARNING_RATE = 0.5
MAX_EPOCHS = 50


@dataclass(frozen=True)
class SubwordSettings:
    """Model size, training hyperparameters and size limits for the labelled training sample.

    The sample contains at most ``sample_documents`` untruncated texts, totalling at most ``sample_bytes``.
    """

    gram_sizes: tuple[int, ...]
    bucket_bits: int = 20
    dimensions: int = 8
    epochs: int = 5
    min_updates: int = 6000
    learning_rate: float = 15.0
    sample_documents: int = 4000
    sample_bytes: int = 12 * 2**20
    seed: int = 42


class SubwordBag(NamedTuple):
    """A text's distinct hash buckets and the fraction of its subwords in each."""

    buckets: np.ndarray
    shares: np.ndarray


def _tokenize(texts: pa.Array) -> Words:
    words = tokenize_without_punctuation(texts)
    if (pc.max(pc.binary_length(words.values)).as_py() or 0) <= MAX_WORD_CHARS:
        return words
    return tokenize_without_punctuation(
        pc.replace_substring_regex(
            texts, rf"([^ -/:-@[-`{{-~\s]{{{MAX_WORD_CHARS}}})", r"\1 "
        )
    )


def hash_subwords(
    words: pa.Array, settings: SubwordSettings, hashes: PrefixHashes
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ``<word>`` and its n-grams, returning the flattened bucket ids and per-word offsets."""
    data, offsets = byte_view(pc.binary_join_element_wise("<", words, ">", ""))
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_bounds = np.searchsorted(char_offsets, offsets)
    word_ends = word_bounds[1:][offsets_to_parent_indices(word_bounds)]
    ends = np.arange(len(word_ends))[:, None] + np.array(
        [len(data) + 1, *settings.gram_sizes]
    )
    ends[word_bounds[:-1], 0] = word_bounds[1:]
    in_bounds = ends <= word_ends[:, None]
    counts = in_bounds.sum(axis=1)
    subword_hashes = hashes.load(data).between(
        np.repeat(char_offsets[:-1], counts), char_offsets[ends[in_bounds]]
    )
    return (mix64(subword_hashes) >> (64 - settings.bucket_bits)).astype(
        np.int32
    ), sizes_to_offsets(counts)[word_bounds]


def build_subword_bags(texts: pa.Array, settings: SubwordSettings) -> list[SubwordBag]:
    """Build a bag of hashed subwords for each text."""
    words = _tokenize(texts)
    hashes = PrefixHashes()
    bags = []
    for start, end in zip(words.offsets[:-1], words.offsets[1:]):
        doc_words = words.values[start:end]
        chunks = [
            hash_subwords(doc_words[lo:hi], settings, hashes)[0]
            for lo, hi in iter_chunk_bounds(byte_view(doc_words)[1], BLOCK)
        ]
        buckets, counts = np.unique(
            np.concatenate([np.empty(0, np.int32), *chunks]), return_counts=True
        )
        bags.append(SubwordBag(buckets, (counts / counts.sum()).astype(np.float32)))
    return bags


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class ModelOutput(NamedTuple):
    """Per-text class ``logits``, subword count, and fraction of subwords seen in training."""

    logits: np.ndarray
    n_subwords: np.ndarray
    familiarity: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier whose size depends only on its settings."""

    settings: SubwordSettings
    embeddings: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def read(self, texts: pa.Array) -> ModelOutput:
        """Classify full texts, embedding each distinct word once. With no words, the logits equal the bias."""
        words, hashes = _tokenize(texts), PrefixHashes()
        encoded = words.values.dictionary_encode()
        word_features = np.empty(
            (self.settings.dimensions + 2, len(encoded.dictionary))
        )
        for start, end in iter_chunk_bounds(
            byte_view(encoded.dictionary)[1], BLOCK // 4
        ):
            buckets, offsets = hash_subwords(
                encoded.dictionary[start:end], self.settings, hashes
            )
            word_features[:-2, start:end] = np.add.reduceat(
                self.embeddings.take(buckets, axis=0), offsets[:-1]
            ).T
            word_features[-2, start:end] = np.diff(
                sizes_to_offsets(self.seen[buckets])[offsets]
            )
            word_features[-1, start:end] = np.diff(offsets)
        word_ids = encoded.indices.to_numpy().astype(np.intp)
        has_words = np.diff(words.offsets) > 0
        sums = np.zeros((len(word_features), len(texts)))
        for feature_sums, feature_values in zip(sums, word_features):
            feature_sums[has_words] = np.add.reduceat(
                feature_values[word_ids], words.offsets[:-1][has_words]
            )
        means = sums[:-1] / np.maximum(sums[-1], 1)
        logits = sum(
            mean[:, None] * weights for mean, weights in zip(means[:-1], self.weights)
        )
        return ModelOutput(logits + self.bias, sums[-1], means[-1])


def _compute_learning_rates(
    bags: Sequence[SubwordBag], labels: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's relative learning rate and whether it occurs in any text.

    Averaging over a long text dilutes the few discriminative subwords, so plain gradient descent
    fits the many uninformative ones first. To compensate, a bucket's learning rate increases with
    its association with the class label, as measured by the G-test.
    """
    doc_freqs = np.zeros(n_buckets)
    g_stats = np.zeros(n_buckets)
    class_totals = np.bincount(labels, [len(bag.buckets) for bag in bags])
    for label in np.flatnonzero(class_totals):
        class_doc_freqs = np.zeros(n_buckets)
        for doc_idx in np.flatnonzero(labels == label):
            class_doc_freqs[bags[doc_idx].buckets] += 1
        doc_freqs += class_doc_freqs
        g_stats += (
            2
            * class_doc_freqs
            * np.log(
                np.maximum(class_doc_freqs, 1)
                * class_totals.sum()
                / class_totals[label]
            )
        )
    g_stats = np.maximum(g_stats - 2 * doc_freqs * np.log(np.maximum(doc_freqs, 1)), 0)
    rates = (g_stats / (g_stats + EVIDENCE_SMOOTHING)) ** 2
    return (rates / max(rates.max(), 1e-9)).astype(np.float32), doc_freqs > 0


def train(
    texts: pa.Array, labels: np.ndarray, n_classes: int, settings: SubwordSettings
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with AdaGrad, one text per update."""
    rng = np.random.default_rng(settings.seed)
    bags = build_subword_bags(texts, settings)
    rates, seen = _compute_learning_rates(bags, labels, 2**settings.bucket_bits)
    for doc_idx, bag in enumerate(bags):
        is_trainable = rates[bag.buckets] >= MIN_LEARNING_RATE
        bags[doc_idx] = SubwordBag(bag.buckets[is_trainable], bag.shares[is_trainable])
    rates *= settings.learning_rate

    embeddings = np.zeros((len(rates), settings.dimensions), np.float32)
    weights = rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, n_classes))
    bias = np.zeros(n_classes)
    bucket_sq_grads = np.full(len(rates), 1e-8, np.float32)
    weight_sq_grads = 1.0
    bias_sq_grads = 1.0
    epochs = min(
        MAX_EPOCHS, max(settings.epochs, settings.min_updates // max(1, len(bags)))
    )
    for doc_idx in np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]):
        buckets = bags[doc_idx].buckets.astype(np.intp)
        term_freqs = bags[doc_idx].shares
        vectors = embeddings.take(buckets, axis=0)
        hidden = term_freqs @ vectors
        error = softmax(hidden @ weights + bias)
        error[labels[doc_idx]] -= 1
        hidden_grad = (weights @ error).astype(np.float32)
        bucket_sq_grads[buckets] = sq_grads = bucket_sq_grads[
            buckets
        ] + term_freqs**2 * (hidden_grad @ hidden_grad)
        embeddings[buckets] = vectors - np.outer(
            rates[buckets] * term_freqs / np.sqrt(sq_grads), hidden_grad
        )
        weight_sq_grads += (hidden @ hidden) * (error @ error)
        bias_sq_grads += error @ error
        weights -= (
            SOFTMAX_LEARNING_RATE / np.sqrt(weight_sq_grads) * np.outer(hidden, error)
        )
        bias -= SOFTMAX_LEARNING_RATE / np.sqrt(bias_sq_grads) * error
    return SubwordModel(settings, embeddings, seen, weights, bias)
