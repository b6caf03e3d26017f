"""Tests for filtering documents by an ID list, with and without broadcasting the list."""

import pytest

from kerbwatch.llm.corpus import split_join_candidates, exclude_documents
from kerbwatch.session import create_small_dataframe
from kerbwatch.staging import stage
from tests.support import column


@pytest.fixture(scope="module")
def docs(spark):
    return stage(
        create_small_dataframe(
            spark, [("a", 1), (None, 2), ("", 3), ("a", 4)], "text string, doc_id long"
        )
    )


@pytest.fixture(scope="module")
def listed(spark):
    return stage(
        create_small_dataframe(spark, [(2,), (2,), (4,), (9,), (None,)], "doc_id long")
    )


def test_excludes_listed_documents_and_shuffles_only_for_large_lists(
    docs, listed, either_join, capsys
):
    filtered_df = exclude_documents(docs, listed)
    filtered_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == (
        either_join == "shuffle"
    )
    assert (
        sorted(column(filtered_df, "doc_id")) == [1, 3]
        and filtered_df.columns == docs.columns
    )


def test_split_join_candidates_assigns_each_row_to_one_split(docs, listed, either_join):
    split_ids = [
        sorted(column(split_df, "doc_id"))
        for split_df in split_join_candidates(docs, listed)
    ]
    assert (
        split_ids
        == {"broadcast": [[2, 4], [1, 3]], "shuffle": [[1, 2, 3, 4], []]}[either_join]
    )
