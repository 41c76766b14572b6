"""Joining trips to the zone lookup.

The zone lookup is a small dimension.  The joins are written as plain
equi-joins and left to Catalyst: the Parquet scan of the lookup is far below
``spark.sql.autoBroadcastJoinThreshold``, so the planner broadcasts it after
checking its size, and falls back to a shuffle join if a lookup ever grows.
A broadcast side never shuffles the trips, so a hot pickup zone cannot skew
the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_side(zones: DataFrame, prefix: str, keep: tuple[str, ...] = ("Zone",)) -> DataFrame:
    """Zone lookup renamed for one side of a trip: ``<prefix>_id`` plus columns.

    Renaming before the join keeps pickup and drop-off columns apart when the
    same dimension is joined twice.
    """
    cols = [F.col("LocationID").alias(f"{prefix}_id")]
    cols += [F.col(c).alias(f"{prefix}_{c.lower()}") for c in keep]
    return zones.select(*cols)


def join_zone(trips: DataFrame, zones: DataFrame, id_col: str, prefix: str,
              keep: tuple[str, ...] = ("Zone",), how: str = "inner") -> DataFrame:
    """Attach one zone side to the trips by ``id_col``.

    Inner by default: NULL ids and ids without a zone drop.
    """
    side = zone_side(zones, prefix, keep)
    joined = trips.join(side, trips[id_col] == side[f"{prefix}_id"], how)
    return joined.drop(f"{prefix}_id")


def join_zone_pair(trips: DataFrame, zones: DataFrame, pickup_col: str = "PULocationID",
                   dropoff_col: str = "DOLocationID", keep: tuple[str, ...] = ("Zone",),
                   how: str = "inner") -> DataFrame:
    """Attach the pickup and the drop-off zone (columns ``pickup_*``, ``dropoff_*``)."""
    out = join_zone(trips, zones, pickup_col, "pickup", keep, how)
    return join_zone(out, zones, dropoff_col, "dropoff", keep, how)
