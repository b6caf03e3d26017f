"""Vectorized word tokenization for Arrow string arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbwatch.llm.batches import binary_array, byte_view, list_view, sizes_to_offsets
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps every non-alphanumeric ASCII character to a space.
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


class Words(NamedTuple):
    """A flat array of the words of several texts, with each text's offset into it."""

    values: pa.Array
    offsets: np.ndarray


def _split_words(texts: pa.Array) -> Words:
    tokens, offsets = list_view(pc.ascii_split_whitespace(texts))
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    if is_non_empty.all():
        return Words(tokens, offsets)
    return Words(tokens.filter(is_non_empty), sizes_to_offsets(is_non_empty)[offsets])


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _split_words(pc.ascii_lower(texts))


def tokenize_without_punctuation(texts: pa.Array) -> Words:
    """Lowercase all letters and split on ASCII whitespace and punctuation."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    translated = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return _split_words(binary_array(translated, offsets).view(pa.string()))
