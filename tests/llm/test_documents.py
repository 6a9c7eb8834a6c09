import pytest

from tests.llm.corpus import create_docs_df
from tests.support import to_multiset, create_isolated_session
from triplemill import settings
from triplemill.llm.documents import key_columns, join_findings
from triplemill.operators.staging import stage


@pytest.mark.parametrize(
    "limit", ["100000", "1000", "-1"], ids=["broadcast", "screened", "shuffled"]
)
def test_findings_join_to_exactly_the_matching_rows(spark, limit):
    rows = [(doc_id, "clean" if doc_id % 5 else "found") for doc_id in range(200)]
    rows += [
        (0, "found"),
        (0, "clean"),
        (None, "found"),
        (None, "clean"),
        (None, None),
        (1, None),
        (2, ""),
    ]
    docs = create_docs_df(
        create_isolated_session(spark, {settings.BROADCAST_BYTES: limit}), rows
    )
    keys_df = docs.where("text = 'found'").select(*key_columns())
    joined_df = join_findings(
        docs,
        stage(keys_df.selectExpr("*", "explode(array(2, 1)) AS line_no"), "findings"),
        "line_no",
    )
    assert joined_df.select("row.*").dtypes == docs.dtypes
    assert to_multiset(
        joined_df.selectExpr("row.doc_id", "row.text", "string(findings.line_no)")
    ) == to_multiset(
        (doc_id, text, "[1, 2]" if text == "found" else "[]") for doc_id, text in rows
    )
