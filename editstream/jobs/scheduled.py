"""Scheduled incremental load that applies one day's edits to all tables in a store."""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from editstream.functions.aggregates import sum_columns
from editstream.functions.times import DAY
from editstream.jobs import daily
from editstream.schema.spec import TableSpec
from editstream.session import cached, run_concurrently
from editstream.store.store import Load, Store

LOAD_LOG = TableSpec(
    "load_log",
    """
    load_date DATE, table_name STRING, inserted_rows BIGINT, updated_rows BIGINT, row_count BIGINT,
    edits_covered BIGINT
    """,
    dated_by=None,
)

# (table name in the load log, merge spec, SQL expression for the number of edits per row)
_TABLES = (
    ("edits", daily.ARCHIVE_EDITS, "1"),
    ("edit_stats_1min", daily.ADD_MINUTE_COUNTERS, "total_edits"),
    ("top_articles", daily.OVERWRITE_ARTICLE_MINUTES, "edit_count"),
    ("article_totals", daily.UPDATE_ARTICLE_TOTALS, "total_edits"),
    ("spikes", daily.INSERT_RUNNING_ALERTS, "NULL"),
)


def load_day(store: Store, source: DataFrame, load_date: datetime.date) -> bool:
    """Load the edits in `source` ingested on `load_date` (UTC) and record the load metrics.

    The tables and the load log are committed together. Return False if the date was already
    loaded or has no edits.
    """
    start = datetime.datetime.combine(load_date, datetime.time(), datetime.UTC)
    time_col = "ingested_at"
    edits = source.filter((col(time_col) >= start) & (col(time_col) < start + DAY))

    def merge_table(load: Load, merge_spec: daily.MergeSpec) -> None:
        merge_spec.write(load, merge_spec.summarise(daily.with_load_date(edits)))

    def write_tables(load: Load) -> None:
        with cached(edits):
            run_concurrently(
                store.spark, *(partial(merge_table, load, m) for _, m, _ in _TABLES)
            )
        load.append(
            LOAD_LOG, _build_load_log_rows(load).withColumn("load_date", lit(load_date))
        )

    store.create(LOAD_LOG, *(merge_spec.spec for _, merge_spec, _ in _TABLES))
    loaded = not edits.isEmpty() and store.apply(f"day-{load_date}", write_tables)
    daily.compact_undated_tables(store)
    return loaded


def _build_load_log_rows(load: Load) -> DataFrame:
    """Compute per-table metrics: last logged totals, plus rows written, minus rows replaced.

    Both counts come from the parts of the stored table the load touched, avoiding a full scan.
    """

    def build_deltas(
        table_name: str, df: DataFrame, sign: int, edits_expr: str
    ) -> DataFrame:
        metric_exprs = (
            f"{sign}L",
            f"{int(sign < 0)}L",
            f"{sign}L",
            f"{sign} * bigint({edits_expr})",
        )
        return df.selectExpr(f"'{table_name}'", *metric_exprs)

    log_by_table = load.stored(LOAD_LOG).groupBy("table_name")
    metric_dfs = [
        log_by_table.agg(lit(0), lit(0), F.max("row_count"), F.max("edits_covered"))
    ]
    for table_name, (spec, *_), edits_expr in _TABLES:
        written = load.written(spec)
        metric_dfs += build_deltas(table_name, written, 1, edits_expr), build_deltas(
            table_name, load.store.spark.range(1), 0, "NULL"
        )
        if spec.keys:
            replaced = load.stored_near(spec, written).join(
                written, list(spec.keys), "left_semi"
            )
            metric_dfs.append(build_deltas(table_name, replaced, -1, edits_expr))
    metrics = reduce(DataFrame.union, metric_dfs).toDF(*LOAD_LOG.schema.names[1:])
    return metrics.groupBy("table_name").agg(
        *sum_columns("inserted_rows", "updated_rows", "row_count"),
        F.sum("edits_covered").alias("edits_covered"),
    )
