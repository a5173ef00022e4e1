"""Weather ingest: stamp decoded rows, copy them to alias sites, dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.constants import WEATHER_PARAMS
from heliocast.operators.aliases import carried_rows
from heliocast.operators.common import bounded_broadcast, keep_latest, run_column


def stamp_rows(decoded: DataFrame, stations: DataFrame,
               params: tuple[str, ...] = WEATHER_PARAMS) -> DataFrame:
    """Decoded rows with their station's site and fetch time; NULL -> 0.

    Rows of stations missing from the list are dropped.  The station list is
    a dimension bounded by the number of provider locations.
    """
    sites = bounded_broadcast(stations.select("geo_id", "gtp"))
    stamped = decoded.join(sites, "geo_id")
    extra = [c for c in ("_elem",) if c in decoded.columns]
    return (stamped.select(*run_column(stamped), "gtp", "datetime_msc", F.col("fetched_at").alias("loadtime"),
                           *params, *extra, "geo_id")
                   .na.fill(0.0, list(params)))


def latest_own_rows(stamped: DataFrame) -> DataFrame:
    """One row per site-hour among the own rows of each batch.

    The latest fetch wins, then the later element of its body; the station
    id only makes the choice deterministic when two stations share a site.
    """
    order = [F.col("loadtime").desc(), F.col("_elem").desc(), F.col("geo_id").desc()]
    return keep_latest(stamped, [*run_column(stamped), "gtp", "datetime_msc"], order)


def copy_to_aliases(own: DataFrame, rules: DataFrame,
                    params: tuple[str, ...] = WEATHER_PARAMS) -> DataFrame:
    """Apply the ordered copy rules hour by hour and return the final rows.

    Each site-hour ends with the row of the site whose data it finally
    carries: a copy replaces a target's own row for the hours its source
    held at that point, and keeps the source's load time.
    """
    run = run_column(own)
    carried = carried_rows(own.select(*run, "gtp", "datetime_msc", "loadtime", *params), rules, [*run, "datetime_msc"])
    return carried.select(*run, "gtp", "datetime_msc", "loadtime", *params)
