"""Test deterministic corpus jobs against their reference SQL."""

import pytest

from lotwise.llm import queries, queries_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_VECTORS),
    ],
    ids=["documents", "embeddings"],
)
def test_near_duplicates_match_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.sql(sql))
