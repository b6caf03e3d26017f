"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbwatch.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor",
    "block",
    "cell",
    "component",
    "count",
    "digest",
    "end",
    "label",
    "length",
    "node",
    "part",
    "rank",
    "_rank",
    "row",
    "score",
    "spans",
    "start",
    "weight",
    "word",
    "with.dot",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that test for name conflicts with an operator's internal columns."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows with conflicting columns added."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def brute_force_removal(
    texts: dict[int, str | None], size: int
) -> dict[int, tuple[list, bytes]]:
    """Remove previously seen ``size``-byte substrings and return each text's removed ranges and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removal_mask[start : start + size] = b"\1" * size
            seen.add(data[start : start + size])
        removed_ranges = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results[doc_id] = removed_ranges, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def brute_force_components(
    texts: dict[int, str | None], size: int, threshold: str
) -> dict[int, tuple[int, int]]:
    """Return each text's shingle count and connected component ID using all-pairs Jaccard similarity."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = tokenize(text)
        starts = range(max(1, len(words) - size + 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + size]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    component_ids = {doc_id: doc_id for doc_id in texts}
    for (left, right), overlap in Counter(
        p for ids in inverted_index.values() for p in combinations(ids, 2)
    ).items():
        low, high = sorted((component_ids[left], component_ids[right]))
        if low != high and overlap >= Fraction(threshold) * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return {doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts}
