"""Tokenise documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from kerbwatch.llm.batches import (
    Batches,
    binary_array,
    byte_view,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_chunk_bounds,
    concat_ranges,
    split_batches_by_bytes,
)
from kerbwatch.llm.corpus import select_texts
from kerbwatch.session import broadcast_with_code, register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Limits for the per-worker token id cache: number of words, and bytes per word.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 64
SLICE_BYTES = 3 * 2**20
ENCODE_CALL_BYTES = 2**14

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# The byte-level BPE pre-tokenizer regex, and the bytes that map to themselves in its vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = frozenset(
    (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
)

# UTF-8 bytes below this encode Latin characters, which are classified the same in all Unicode versions.
LATIN_BYTES = 0xC9


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordCachingTokenizer:
    """Produces the same ids as a ``tokenizers`` definition, but encodes each distinct word only once.

    Byte-level BPE never merges across the start of whitespace, or across the space before a word,
    so texts can be split there. Uncached Latin words are encoded by ``tiktoken`` with the same merges,
    which is several times faster. Other tokenizer types fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core; Spark provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_openers(self) -> np.ndarray | None:
        """Mask of byte values that cannot start whitespace or a special token; None if splitting is unsafe."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if not (is_byte_level and isinstance(self._tokenizer.model, models.BPE)):
            return None
        if pre_tokenizer.add_prefix_space or self._tokenizer.normalizer is not None:
            return None
        if any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in special_tokens
        ):
            return None
        is_word_start = np.arange(256) > ord(" ")
        is_word_start[
            [
                *UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in special_tokens),
            ]
        ] = False
        return is_word_start

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in special_tokens.items()
        }
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    @cached_property
    def _quick_encoding(self) -> tiktoken.Encoding | None:
        """The equivalent ``tiktoken`` encoding, or None if the ids are not in merge order as it requires."""
        model = json.loads(self.definition)["model"]
        extra_codepoints = count(256)
        if not np.all(
            np.diff(
                [
                    model["vocab"]["".join(pair).replace(" ", "")]
                    for pair in model["merges"]
                ]
            )
            > 0
        ):
            return None
        byte_decoder = {
            byte if byte in PRINTABLE_BYTES else next(extra_codepoints): byte
            for byte in range(256)
        }
        special_tokens = {
            token.content: token_id
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        regular_tokens = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in regular_tokens.items()
        }
        return tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def _encode_quickly(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._quick_encoding.encode_to_numpy(text, allowed_special="all")
            for text in strings.to_pylist()
        ]
        return np.concatenate(encoded, dtype=ID_TYPE), sizes_to_offsets(
            list(map(len, encoded))
        )

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            strings.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, sizes_to_offsets(list(map(len, encodings)))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of byte offsets that are guaranteed to be token boundaries."""
        separators = 1 + np.flatnonzero(
            (data[1:-1] == ord(" ")) | (data[1:-1] == ord("\n"))
        )
        after_word = (data[separators - 1] > ord(" ")) & (
            data[separators - 1] <= ord("~")
        )
        before_word = (data[separators] == ord(" ")) & self._word_openers[
            data[separators + 1]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separators[after_word | before_word]] = True
        return is_boundary

    def _encode_words(self, words: pa.Array, encode: Callable) -> list[bytes]:
        """Return each word's packed token ids. Words that cannot merge are encoded as one string for speed."""
        data, offsets = byte_view(words)
        ids, _ = encode(
            binary_array(data, offsets[~self._cuts(data)[offsets]]).view(pa.string())
        )
        packed_offsets = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize
        )
        return (
            binary_array(ids.view(np.uint8), packed_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache_keys = words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, cache_keys))
        data, offsets = byte_view(words)
        is_miss = np.array([ids is None for ids in packed_ids], bool)
        is_cacheable = np.diff(offsets) <= MAX_CACHED_WORD_BYTES
        use_tiktoken = (
            is_cacheable
            & (np.maximum.reduceat(data, offsets[:-1]) < LATIN_BYTES)
            & bool(self._quick_encoding)
        )
        for encode, mask in (
            (self._encode_quickly, use_tiktoken),
            (self._encode_each, ~use_tiktoken),
        ):
            misses = np.flatnonzero(is_miss & mask)
            for start, end in iter_chunk_bounds(
                sizes_to_offsets(np.diff(offsets)[misses]), ENCODE_CALL_BYTES
            ):
                for idx, ids in zip(
                    misses[start:end].tolist(),
                    self._encode_words(words.take(misses[start:end]), encode),
                ):
                    packed_ids[idx] = ids
        indices_to_cache = np.flatnonzero(is_miss & is_cacheable)[
            : MAX_CACHED_WORDS - len(self._known)
        ].tolist()
        self._known.update(
            (cache_keys[idx], packed_ids[idx]) for idx in indices_to_cache
        )
        return pa.array(packed_ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        if self._word_openers is None:
            return self._encode_each(texts)
        data, offsets = byte_view(texts)
        is_boundary = self._cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        packed_ids, packed_offsets = byte_view(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view(ID_TYPE),
            packed_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, the zero-based ``piece`` index, its
    ``start`` and ``length`` in the document, and its ``ids`` packed as little-endian uint32. Null text is
    treated as empty and produces only ``end_id``. Rows with a null id are dropped, duplicate ids are
    reduced to their maximum text, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1.")
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer = broadcast_with_code(docs.sparkSession, WordCachingTokenizer(definition))

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            ids, offsets = tokenizer.value.encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            doc_indices = offsets_to_parent_indices(sizes_to_offsets(n_pieces))
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            ends = (
                n_tokens[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            packed_ids = np.insert(ids, offsets[1:], end_id).view(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        packed_ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
                    ),
                }
            )

    return (
        select_texts(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize_partition, PIECE_SCHEMA)
    )
