"""Daily fan-speed summaries that answer quantiles for any period without the frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import N1

QUANTILES = {"n1_p50": 0.5, "n1_p95": 0.95, "n1_p99": 0.99}
# Values kept at each level of a sketch: ranks are then off by about 0.2% of the samples, however many sketches are merged.
SKETCH_SIZE = 1600


def daily_summaries(n1_versioned: DataFrame) -> DataFrame:
    """One quantile sketch per aircraft type and flight date (UTC), with its number of samples.

    Rows without a fan speed or a flight date are left out.
    """
    day = X.utc_date(X.utc_time(F.col("FLIGHT_DATE_EXACT")))
    rows = n1_versioned.select(F.col("AIRCRAFT_TYPE").alias("aircraft_type"), day.alias("flight_date"), N1)
    finite = rows.where(f"flight_date IS NOT NULL AND {N1} IS NOT NULL AND NOT isnan({N1}) AND abs({N1}) <> double('infinity')")
    return finite.groupBy("aircraft_type", "flight_date").agg(
        F.count("*").alias("samples"), F.kll_sketch_agg_double(N1, F.lit(SKETCH_SIZE)).alias("sketch"))


def period_quantiles(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Samples, median, 95th and 99th percentile per period and aircraft type, from stored summaries.

    Periods include both ends and may overlap.  A quantile is one of the values.
    """
    asked = summaries.sparkSession.createDataFrame(list(dict.fromkeys(periods)), "period_start date, period_end date")
    held = summaries.join(F.broadcast(asked), F.col("flight_date").between(F.col("period_start"), F.col("period_end")))
    merged = held.groupBy("period_start", "period_end", "aircraft_type").agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("period_start", "period_end", "aircraft_type", "samples",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
