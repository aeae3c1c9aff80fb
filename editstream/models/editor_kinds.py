"""Behavioural clustering of editors, for finer segmentation than bot versus human."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log10

from editstream.functions.fields import normalize_editor_name
from editstream.models.training import assemble_feature_vector
from editstream.schema.tables import ARTICLE
from editstream.session import materialize

FEATURES = ("log_edits", "spread", "bot_share", "new_share", "removal_share")


def build_editor_profiles(edits: DataFrame, min_edits: int = 5) -> DataFrame:
    """Compute volume, article diversity and edit-type shares for editors reaching `min_edits`."""
    edit_count = col("edits")
    return (
        edits.filter(normalize_editor_name().isNotNull())
        .groupBy("user_name")
        .agg(
            count("*").alias("edits"),
            count_distinct(*ARTICLE).alias("spread"),
            count_if("is_bot").alias("bot_share"),
            count_if("is_new_page").alias("new_share"),
            count_if(col("delta_bytes") < 0).alias("removal_share"),
        )
        .filter(edit_count >= min_edits)
        .select(
            "user_name",
            log10(edit_count).alias("log_edits"),
            *((col(name) / edit_count).alias(name) for name in FEATURES[1:]),
        )
    )


def cluster_editors(
    edits: DataFrame, num_clusters: int = 5, min_edits: int = 5
) -> DataFrame:
    """Return editor profiles with a `cluster_id` assigned by k-means."""
    profiles = materialize(build_editor_profiles(edits, min_edits))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    assembled = profiles.select(
        "*", assemble_feature_vector({name: col(name) for name in FEATURES})
    )
    # The default solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=0,
        tol=0.005,
        maxIter=30,
        solver="row",
        predictionCol="cluster_id",
    )
    return kmeans.fit(assembled).transform(assembled).drop("features")
