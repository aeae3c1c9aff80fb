"""Tests that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from editstream.plans import estimates
from editstream.reports import sketches
from editstream.sources.datasets import read_edits
from editstream.store.store import Store
from tests.support import (
    assert_same_rows,
    run_duckdb_sql,
    collect_dicts,
    edit,
    make_edits_df,
    values,
)


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"


def pair_rows_by_key(result_df, exact, *keys):
    """Pair estimated and exact rows by key, asserting that the keys match one-to-one."""
    estimated_rows, exact_rows = (
        sorted(rows, key=lambda row: [row[key] for key in keys])
        for rows in (collect_dicts(result_df), exact.to_pylist())
    )
    assert [[row[k] for k in keys] for row in estimated_rows] == [
        [row[k] for k in keys] for row in exact_rows
    ]
    return zip(estimated_rows, exact_rows)


def test_unique_editors(spark, data_dir):
    exact = run_duckdb_sql(
        data_dir,
        """
        SELECT wiki, period, period_start, count(*) AS edits, count(DISTINCT user_name) AS editors
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS period,
                     unnest([date_trunc('hour', event_time), date_trunc('day', event_time),
                             date_trunc('day', min(event_time) OVER (PARTITION BY wiki))])
                         AS period_start
              FROM edits)
        GROUP BY ALL
        """,
    )
    result_df = estimates.approx_unique_editors(spark, data_dir)
    for row, exact_row in pair_rows_by_key(
        result_df, exact, "wiki", "period", "period_start"
    ):
        assert row["edits"] == exact_row["edits"]
        tolerance = 2 if exact_row["editors"] else 0
        assert row["editors_estimate"] == pytest.approx(
            exact_row["editors"], rel=0.05, abs=tolerance
        )


def test_stored_sketches_merge_incremental_loads(spark, tmp_path):
    store = Store(spark, tmp_path)
    for names in (["ann", "", None], ["ann", "bob"]):
        edits_df = make_edits_df(spark, [edit(user_name=name) for name in names])
        store.run("sketch", lambda load: sketches.add_editor_sketches(load, edits_df))
    counts_df = sketches.unique_editors(store.read(sketches.EDITOR_SKETCHES))
    assert values(counts_df, "edits", "editors_estimate") == [(5, 3)] * 3


def test_rolling_editors(spark, data_dir):
    exact = run_duckdb_sql(
        data_dir,
        """
        SELECT DISTINCT date_trunc('minute', event_time) AS window_start,
               count(*) OVER span AS edits, count(DISTINCT user_name) OVER span AS editors,
               count(DISTINCT (title, wiki)) OVER span AS articles
        FROM edits WINDOW span AS (ORDER BY window_start RANGE INTERVAL 29 MINUTE PRECEDING)
        """,
    )
    result_df = estimates.approx_rolling_editors(spark, data_dir)
    for row, exact_row in pair_rows_by_key(result_df, exact, "window_start"):
        assert row["edits_30"] == exact_row["edits"]
        for metric in ("editors", "articles"):
            assert row[f"{metric}_estimate"] == pytest.approx(
                exact_row[metric], rel=0.05, abs=2
            )


def test_heavy_articles(spark, data_dir):
    exact = run_duckdb_sql(
        data_dir,
        """
        SELECT wiki, title, count(*) AS edits, sum(count(*)) OVER (PARTITION BY wiki)::INT AS total
        FROM edits GROUP BY wiki, title
        """,
    )
    rows = collect_dicts(estimates.approx_heavy_articles(spark, data_dir))
    rows_by_key = {(row["wiki"], row["title"]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    for exact_row in exact.to_pylist():
        row, share = (
            rows_by_key.pop((exact_row["wiki"], exact_row["title"]), None),
            exact_row["edits"] / exact_row["total"],
        )
        assert share >= 0.001 if row else share < 0.002
        if row:
            assert row["wiki_edits"] == exact_row["total"]
            assert (
                abs(row["edits_estimate"] - exact_row["edits"])
                <= 0.001 * exact_row["total"]
            )
    assert not rows_by_key


def test_edit_size_quantiles(spark, data_dir):
    exact = run_duckdb_sql(
        data_dir,
        """
        SELECT language, is_bot, list(delta_bytes ORDER BY delta_bytes) AS sizes
        FROM edits WHERE delta_bytes IS NOT NULL GROUP BY ALL
        """,
    )
    result_df = estimates.approx_edit_size_quantiles(spark, data_dir)
    for row, exact_row in pair_rows_by_key(result_df, exact, "language", "is_bot"):
        sizes = exact_row["sizes"]
        assert row["edits"] == len(sizes)
        assert (row["min_bytes"], row["max_bytes"]) == (sizes[0], sizes[-1])
        for percentile in (5, 50, 95, 99):
            value = row[f"p{percentile:02}"]
            assert value in sizes
            assert 100 * bisect_right(sizes, value) >= (percentile - 0.5) * len(sizes)
            assert 100 * bisect_left(sizes, value) <= (percentile + 0.5) * len(sizes)


def test_wiki_editor_overlap(spark, data_dir):
    exact = run_duckdb_sql(
        data_dir,
        """
        WITH wikis AS (
            SELECT wiki, list(DISTINCT user_name) AS names FROM edits WHERE user_name <> ''
            GROUP BY wiki
        )
        SELECT a.wiki AS wiki_a, b.wiki AS wiki_b, list_unique(a.names || b.names) AS either,
               len(a.names) + len(b.names) - either::INT AS shared
        FROM wikis a JOIN wikis b ON a.wiki < b.wiki
        """,
    )
    result_df = estimates.approx_wiki_editor_overlap(spark, data_dir)
    for row, exact_row in pair_rows_by_key(result_df, exact, "wiki_a", "wiki_b"):
        assert 0 <= row["shared_estimate"] <= row["either_estimate"]
        for metric in ("either", "shared"):
            assert abs(row[f"{metric}_estimate"] - exact_row[metric]) <= max(
                2, 0.03 * exact_row["either"]
            )


def test_overlap_matrix_is_independent_of_tile_size(spark, sample_dir):
    edits_df = read_edits(spark, sample_dir)
    assert_same_rows(
        *(
            sketches.approx_wiki_editor_overlap(edits_df, tile_size)
            for tile_size in (3, 1000)
        )
    )
