"""Cluster campaigns by the distribution of their views across dayparts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from stallbook.catalog import entry_point
from stallbook.functions.measures import exprs
from stallbook.runtime import checkpoint
from stallbook.schemas import AD_LEDGER, Table
from stallbook.sinks.store import Store
from stallbook.sources.tables import read_table

# Six-hour buckets, starting at midnight.
DAYPARTS = ("night", "morning", "afternoon", "evening")

DAYPART_SEGMENTS = Table(
    "daypart_segments",
    "segment_id bigint, campaigns bigint, night double, morning double, afternoon double, evening double",
)

Centroids = dict[int, tuple[float, ...]]


def daypart_profiles(ledger: DataFrame) -> DataFrame:
    """Compute the fraction of each campaign's views received in each daypart."""
    bucketed = ledger.filter("views > 0").selectExpr(
        "*", "hour(api_received_at) DIV 6 AS part"
    )
    fraction_exprs = (
        f"sum(if(part = {i}, views, 0)) / sum(views) AS {name}"
        for i, name in enumerate(DAYPARTS)
    )
    return bucketed.groupBy("campaign_id").agg(*exprs(*fraction_exprs))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the label of the nearest centroid, breaking ties by the lowest label.

    The squared distance omits the profile's squared norm, which is the same for every centroid.
    """

    def distance_sql(centroid: tuple[float, ...]) -> str:
        return " + ".join(
            f"{value!r}D * ({value!r}D - 2 * {name})"
            for name, value in zip(DAYPARTS, centroid)
        )

    candidates = ", ".join(
        f"struct({distance_sql(centroid)}, {label}L)"
        for label, centroid in centroids.items()
    )
    return expr(f"array_min(array({candidates})).col2")


def cluster_profiles(profiles: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Cluster profiles with k-means and add ``segment_id``, the minimum campaign ID in each cluster.

    Centroids are initialised to the four one-hot profiles, which groups campaigns by their peak daypart.
    Later iterations never increase the within-cluster variance. Converges once the updated centroids would
    reassign at most a ``tolerance`` fraction of campaigns. Each iteration is one aggregation that collects
    at most four rows.
    """
    centroids: Centroids = {
        i: tuple(float(i == daypart) for daypart in range(4)) for i in range(4)
    }
    previous_label, segment_id_by_label = lit(None), {}
    agg_exprs = exprs(
        "min(campaign_id) AS first",
        "count(*) AS size",
        *(f"avg({name})" for name in DAYPARTS),
    )
    while True:
        assigned = profiles.withColumns(
            {"label": _nearest_centroid(centroids), "previous": previous_label}
        )
        cluster_stats = assigned.groupBy("label").agg(
            expr("count_if(NOT label <=> previous) AS moved"), *agg_exprs
        )
        rows = cluster_stats.collect()
        if sum(row.moved for row in rows) <= tolerance * sum(row.size for row in rows):
            segment_ids = lit(
                [segment_id_by_label.get(label) for label in range(4)]
            ).cast("array<bigint>")
            return profiles.withColumn(
                "segment_id", get(segment_ids, previous_label.cast("int"))
            )
        previous_label, segment_id_by_label = _nearest_centroid(centroids), {
            row.label: row.first for row in rows
        }
        centroids = {row.label: row[-len(DAYPARTS) :] for row in rows}


@entry_point
def campaign_daypart_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster campaigns into at most four daypart segments, and write each segment's size and mean profile."""
    segmented = cluster_profiles(
        checkpoint(daypart_profiles(read_table(spark, data_dir, AD_LEDGER)))
    )
    summary_exprs = exprs(
        "count(*) AS campaigns", *(f"avg({name}) AS {name}" for name in DAYPARTS)
    )
    Store(spark, output_dir)[DAYPART_SEGMENTS].replace(
        segmented.groupBy("segment_id").agg(*summary_exprs)
    )
    return segmented
