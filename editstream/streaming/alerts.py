"""Alert lifecycle: one alert per activity run, updated while the run continues, then expired."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from editstream.functions.times import (
    MINUTE,
    get_cutoff_time,
    add_interval,
    time_bucket_index,
)
from editstream.operators.intervals import with_run_start
from editstream.operators.recency import latest
from editstream.operators.spikes import (
    ALERT_TTL_MINUTES,
    MINUTE_MIN_EDITS,
    get_expired_alerts,
)
from editstream.schema.spec import TableSpec
from editstream.schema.tables import ARTICLE
from editstream.session import cached, run_concurrently
from editstream.sources.topic import decode_messages, is_accepted
from editstream.store.period import Period
from editstream.store.store import Load, Store
from editstream.streaming.runner import TRIGGER, start_loads

# All runs, including those below the alert threshold, since late edits can extend or merge them.
# Partitioned by end date, so a batch finds affected runs in recent partitions regardless of start.
RUNS = TableSpec(
    "activity_runs",
    """
    title STRING, wiki STRING, started_at TIMESTAMP, last_edit_at TIMESTAMP, edits BIGINT,
    first_times ARRAY<TIMESTAMP>
    """,
    dated_by="last_edit_at",
    keys=(*ARTICLE, "last_edit_at"),
)

RUN_ALERTS = replace(
    RUNS,
    name="run_alerts",
    columns="""
    title STRING, wiki STRING, started_at TIMESTAMP, detected_at TIMESTAMP, last_edit_at TIMESTAMP,
    edits BIGINT, is_active BOOLEAN
    """,
)

# The latest broker timestamp per load. Alerts expire by broker time, so replays are deterministic.
CLOCK = TableSpec("topic_clock", "appended_at TIMESTAMP", dated_by="appended_at")


@dataclass(frozen=True)
class RunRule:
    """Inactivity over `gap` ends a run; `min_edits` edits raise an alert with TTL `life_minutes`."""

    gap: timedelta = MINUTE
    min_edits: int = MINUTE_MIN_EDITS
    life_minutes: float = ALERT_TTL_MINUTES


def start_alert_lifecycle(
    messages: DataFrame, store: Store, rule: RunRule = RunRule(), trigger: str = TRIGGER
) -> StreamingQuery:
    """Open, extend, merge and expire the alerts in `RUN_ALERTS` as topic messages arrive."""
    events = decode_messages(messages).select(
        *ARTICLE,
        when(is_accepted(), col("event_time")).alias("event_time"),
        "appended_at",
    )
    store.create(RUNS, RUN_ALERTS, CLOCK)
    return start_loads(
        events, store, "alerts", partial(_process_batch, rule=rule), trigger
    )


def _process_batch(load: Load, batch: DataFrame, rule: RunRule) -> None:
    with cached(batch):
        max_broker_time = latest(batch, "appended_at")
        if max_broker_time is None:
            return
        edits = batch.dropna(subset=["event_time"])
        candidate_runs = _read_overlapping_runs(
            load, Period.covering(edits, "event_time", rule.gap, rule.gap)
        )
        with (
            cached(
                _filter_runs_within_gap(candidate_runs, edits, rule.gap)
            ) as reopened,
            cached(
                _merge_partial_runs(
                    _build_partial_runs(edits, rule).unionByName(reopened), rule
                )
            ) as runs,
        ):
            run_concurrently(
                batch.sparkSession,
                partial(_update_alerts, load, runs, reopened, rule, max_broker_time),
                partial(
                    load.append,
                    CLOCK,
                    batch.agg(F.max("appended_at").alias("appended_at")),
                ),
            )
            load.upsert(RUNS, runs, removed=reopened)


def _read_overlapping_runs(load: Load, period: Period) -> DataFrame:
    """Read stored runs overlapping `period`, first finding their end times via page statistics."""
    overlaps = period.overlaps("started_at", "last_edit_at")
    end_period = load.store.table(RUNS).period_with(
        overlaps, period.onwards(), load.version - 1
    )
    return load.stored(RUNS, end_period).filter(overlaps)


def _update_alerts(
    load: Load,
    runs: DataFrame,
    reopened: DataFrame,
    rule: RunRule,
    newest_message: datetime,
) -> None:
    """Replace the alerts for `reopened` with those for `runs`, and expire alerts past their TTL."""
    prev_broker_time = _read_latest_broker_time(load) or newest_message
    broker_time = max(prev_broker_time, newest_message)
    active_alerts = load.stored(
        RUN_ALERTS, Period.since(get_cutoff_time(prev_broker_time, rule.life_minutes))
    )
    unchanged = active_alerts.join(reopened, list(RUNS.keys), "left_anti")
    expired = get_expired_alerts(
        unchanged, broker_time, rule.life_minutes, time="last_edit_at"
    )
    replaced = reopened.filter(col("edits") >= rule.min_edits)
    load.upsert(
        RUN_ALERTS,
        _build_alerts(runs, rule, broker_time).unionByName(expired),
        removed=replaced,
    )


def _read_latest_broker_time(load: Load) -> datetime | None:
    """Read the latest broker timestamp of earlier loads from the newest date that contains one."""
    table = load.store.table(CLOCK)
    for date in reversed(table.dates()):
        if broker_time := latest(
            table.read_dates([date], up_to=load.version - 1), "appended_at"
        ):
            return broker_time
    return None


def _build_partial_runs(edits: DataFrame, rule: RunRule) -> DataFrame:
    """Pre-aggregate edits per article and gap-sized time bucket. A bucket never spans two runs."""
    bucket_keys = [*ARTICLE, "slot"]
    prior_count = F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy("event_time")
    ) - col("count")
    repeat_count = least("count", greatest(rule.min_edits - prior_count, lit(0))).cast(
        "int"
    )
    return (
        edits.groupBy(*ARTICLE, "event_time")
        .count()
        .withColumn("slot", time_bucket_index("event_time", rule.gap))
        .withColumn(
            "times", when(repeat_count > 0, array_repeat("event_time", repeat_count))
        )
        .groupBy(*bucket_keys)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("last_edit_at"),
            F.sum("count").alias("edits"),
            flatten(collect_list("times")).alias("first_times"),
        )
        .drop("slot")
    )


def _filter_runs_within_gap(
    runs: DataFrame, edits: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored runs within `gap` of the time range of their article's new `edits`."""
    bounds = edits.groupBy(*ARTICLE).agg(
        add_interval(F.min("event_time"), -gap).alias("low"),
        add_interval(F.max("event_time"), gap).alias("high"),
    )
    overlaps = (col("last_edit_at") >= col("low")) & (col("started_at") <= col("high"))
    return runs.join(bounds, list(ARTICLE)).filter(overlaps).select(runs.columns)


def _merge_partial_runs(partial_runs: DataFrame, rule: RunRule) -> DataFrame:
    """Merge partial runs, collecting timestamps from only the first `min_edits` of them per run."""
    run_window = Window.partitionBy(*ARTICLE, "run_start").orderBy("started_at")
    leading_times = when(
        row_number().over(run_window) <= rule.min_edits, col("first_times")
    )
    sorted_times = sort_array(flatten(collect_list("first_times")))
    return (
        with_run_start(partial_runs, ARTICLE, "started_at", "last_edit_at", rule.gap)
        .withColumn("first_times", leading_times)
        .groupBy(*ARTICLE, col("run_start").alias("started_at"))
        .agg(
            F.max("last_edit_at").alias("last_edit_at"),
            F.sum("edits").alias("edits"),
            F.slice(sorted_times, 1, rule.min_edits).alias("first_times"),
        )
    )


def _build_alerts(runs: DataFrame, rule: RunRule, as_of: datetime) -> DataFrame:
    return runs.filter(col("edits") >= rule.min_edits).select(
        *ARTICLE,
        "started_at",
        get("first_times", rule.min_edits - 1).alias("detected_at"),
        "last_edit_at",
        "edits",
        (col("last_edit_at") >= get_cutoff_time(as_of, rule.life_minutes)).alias(
            "is_active"
        ),
    )
