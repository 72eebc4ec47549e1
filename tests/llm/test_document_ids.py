"""Tests that operators that do not order documents accept any ID type, using synthetic texts."""

import pytest

from riskloom.llm.lm_scoring import score_documents
from riskloom.llm.token_alignment import TokenAligner
from tests.llm import corpora


def scored(docs):
    return score_documents(docs, order=1)


def weighed(docs):
    return TokenAligner.load(docs.sparkSession).weigh_links(docs)


@pytest.mark.parametrize(
    "operator, new_id",
    [(scored, "concat('page-', doc_id)"), (weighed, "unhex(sha1(string(doc_id)))")],
)
def test_preserves_id_types_and_values(spark, operator, new_id):
    def with_new_ids(df):
        return df.selectExpr(f"{new_id} AS doc_id", "* EXCEPT (doc_id)")

    docs = corpora.create_documents_df(
        spark, [(1, "the cat sat"), (1, "the mat"), (None, "cat"), (4, None)]
    )
    actual_df = operator(with_new_ids(docs))
    expected_df = with_new_ids(operator(docs))
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
