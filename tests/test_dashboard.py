from editstream.jobs.rebuild import rebuild_store
from editstream.store.snapshot import Snapshot
from tests.support import at, edit, make_edits_df, values


def make_snapshot(spark, rows):
    return Snapshot.of_history(make_edits_df(spark, rows))


def test_sql_parameters_are_bound_as_literals(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    snapshot = make_snapshot(spark, [edit(), edit(wiki=payload)])
    result_df = snapshot.sql(
        "SELECT wiki FROM top_articles WHERE wiki = :wiki", {"wiki": payload}
    )
    assert values(result_df, "wiki") == [(payload,)]
