import duckdb
import pytest

from editstream.llm import queries
from tests.llm.support import to_sorted_tuples


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (
            queries.maximal_conversations,
            "conversations",
            queries.MAXIMAL_CONVERSATIONS_SQL,
        ),
        (queries.quality_verdicts, "documents", queries.QUALITY_VERDICTS_SQL),
    ],
    ids=["conversations", "quality"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, table, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert to_sorted_tuples(query(spark, sample_dir)) == to_sorted_tuples(
            conn.sql(statement).fetchall()
        )
