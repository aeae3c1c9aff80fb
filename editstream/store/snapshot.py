"""A snapshot of the four dashboard tables, independent of the storage backend."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from editstream.operators.rollups import batch_article_counts, minute_stats
from editstream.operators.spikes import build_spike_alerts
from editstream.schema.tables import ARTICLE, DASHBOARD_TABLES
from editstream.store.store import Store


class Snapshot(NamedTuple):
    edits: DataFrame
    minute_stats: DataFrame
    article_counts: DataFrame
    spikes: DataFrame

    @classmethod
    def of_store(cls, store: Store) -> Snapshot:
        """Read the tables as of the store's last committed load."""
        version = store.version()
        return cls(
            *(store.table(spec).read(up_to=version) for spec in DASHBOARD_TABLES)
        )

    @classmethod
    def of_history(cls, edits: DataFrame) -> Snapshot:
        """Derive the tables as views over an edit history."""
        counts = batch_article_counts(edits)
        return cls(edits, minute_stats(edits), counts, build_spike_alerts(counts))

    def as_rows(self) -> DataFrame:
        """Union the four tables, giving each row a table name, timestamp and edit count."""
        article_cols = ", ".join(ARTICLE)
        projections = (
            f"event_time AS row_time, {article_cols}, 1L AS edit_count",
            "window_start AS row_time, total_edits AS edit_count, unique_editors",
            f"window_start AS row_time, {article_cols}, edit_count, is_spike",
            f"detected_at AS row_time, {article_cols}, edits_in_window AS edit_count",
        )
        projected_dfs = (
            df.selectExpr(f"'{spec.name}' AS table_name", *projection.split(", "))
            for spec, df, projection in zip(DASHBOARD_TABLES, self, projections)
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), projected_dfs
        )

    def sql(self, query: str, parameters: dict | list | None = None) -> DataFrame:
        """Run SQL over `edits`, `edit_stats_1min`, `top_articles` and `spikes`.

        Spark binds `parameters` to the query's `:name` or `?` markers as values, never as SQL.
        """
        for spec, df in zip(DASHBOARD_TABLES, self):
            df.createOrReplaceTempView(spec.name)
        return self.edits.sparkSession.sql(query, args=parameters)
