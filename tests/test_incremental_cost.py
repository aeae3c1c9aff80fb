"""Tests that the cost of a batch, load or read scales with its own size, not the store's."""

from datetime import timedelta

import pytest

from editstream.jobs import daily, upkeep
from editstream.operators import skew
from editstream.reports.editors import editor_sessions
from editstream.reports.ingest import ingest_lateness
from editstream.reports.spikes import spike_context
from editstream.schema.tables import EDITS
from editstream.sources.topic import FolderTopic, decode_edits, edits_to_messages
from editstream.store.period import MAX_SPANS, Period
from editstream.store.store import Store
from editstream.streaming.alerts import start_alert_lifecycle
from editstream.streaming.responses import start_new_page_responses
from tests.support import at, edit, make_edits_df, values

HOUR, DAY = 3600, 86_400
STORED_EDIT_COUNT = 300_000


def generate_edits(spark, num_edits, duration_seconds):
    """Generate evenly spaced synthetic edits, 1% of which are page creations."""
    time_expr = f"timestamp_seconds({int(at(0).timestamp())} + id * {duration_seconds} div {num_edits})"
    df = spark.range(num_edits).selectExpr(
        *("id AS edit_id", "id div 100 AS batch_id", f"{time_expr} AS event_time"),
        *(
            f"{time_expr} AS ingested_at",
            "concat('t', id % 5000) AS title",
            "'enwiki' AS wiki",
        ),
        *(
            "'en' AS language",
            "concat('u', id % 999) AS user_name",
            "id % 100 = 0 AS is_new_page",
        ),
    )
    return EDITS.shape(df)


def count_rows_read(spark, action):
    """Run `action` and return the number of rows read from files, per Spark's task metrics."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    stages = {stage for job in jobs if job for stage in job.stageIds}
    retained_stages = filter(tracker.getStageInfo, stages)
    return sum(
        sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained_stages
    )


def test_period_merges_nearest_spans_and_covers_all_rows(spark):
    edits_df = make_edits_df(
        spark, [edit(120 * n) for n in range(300)] + [edit(9 * DAY)]
    )
    period = Period.covering(edits_df, "event_time", back=timedelta(seconds=1))
    assert len(period.spans) == MAX_SPANS
    assert edits_df.filter(period.holds("event_time")).count() == 301
    dates = [
        "2023-12-30",
        "2023-12-31",
        "2024-01-01",
        "2024-01-05",
        "2024-01-09",
        "2024-01-11",
    ]
    assert list(map(period.has_date, dates)) == [False, True, True, False, True, False]


def test_daily_merges_scan_history_once(spark, tmp_path):
    generate_edits(spark, STORED_EDIT_COUNT, 3 * DAY).write.parquet(
        str(tmp_path / "history")
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    merge = daily.ADD_MINUTE_COUNTERS

    def merge_all_batches():
        for batch in daily.build_daily_batches(history_df, merge):
            daily.merge_daily_batch(Store(spark, tmp_path / "store"), batch, merge)

    assert (
        STORED_EDIT_COUNT
        <= count_rows_read(spark, merge_all_batches)
        < 1.1 * STORED_EDIT_COUNT
    )


@pytest.mark.parametrize(
    "report, scans", [(ingest_lateness, 1), (spike_context, 2), (editor_sessions, 2)]
)
def test_reports_avoid_redundant_history_scans(spark, tmp_path, report, scans):
    burst_df = EDITS.shape(make_edits_df(spark, [edit()] * 11))
    generate_edits(spark, STORED_EDIT_COUNT, HOUR).union(burst_df).write.parquet(
        str(tmp_path / "history")
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    rows_read = count_rows_read(spark, lambda: report(history_df).collect())
    assert scans * STORED_EDIT_COUNT <= rows_read < (scans + 0.1) * STORED_EDIT_COUNT


def test_join_with_counts_salts_hot_key_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 10)
    df = spark.range(300).selectExpr("id AS edit_id", "if(id < 100, 0, id) AS key")
    joined_df = skew.salted_join_with_counts(df, df.groupBy("key").count(), ["key"])
    assert "_lane" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(values(joined_df, "edit_id", "key")) == values(df, "edit_id", "key")


def test_lifetime_totals_are_compacted_during_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily, "MAX_LAYERS", 2)
    store = Store(spark, tmp_path)
    merge = daily.UPDATE_ARTICLE_TOTALS
    for batch in daily.build_daily_batches(
        make_edits_df(spark, [edit(n * DAY) for n in range(5)]), merge
    ):
        daily.merge_daily_batch(store.create(merge.spec), batch, merge)
        assert len(store.read(merge.spec).inputFiles()) <= 2
    assert values(store.read(merge.spec), "total_edits") == [(5,)]


def test_append_writes_one_file_per_date_after_wide_shuffle(spark, tmp_path):
    store = Store(spark, tmp_path)
    shuffled_df = generate_edits(spark, 5000, 3 * DAY).repartition(32)
    store.run("append", lambda load: load.append(upkeep.DISTINCT_EDITS, shuffled_df))
    table = store.table(upkeep.DISTINCT_EDITS)
    assert list(map(table.file_count, table.dates())) == [1, 1, 1]
