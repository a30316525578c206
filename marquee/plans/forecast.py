"""Where movies' popularity is heading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A movie needs this many observations for a forecast.
LEAST_OBSERVATIONS = 5
# Holds the slope back where observations are few or close together (in square days).
DAMPING = 500.0
# Forecasts stay numbers however steep a trend is: between e^-50 and e^50.
MOST_LOG = 50.0


def popularity_forecast(silver: DataFrame, days: int = 30) -> DataFrame:
    """Forecast and observed popularity of every snapshot in the last ``days`` of the history.

    Popularity grows and fades by a steady share a day, so each movie gets a straight
    line through the logarithms of what was observed before the ``days`` began.  The
    lines are five running sums per movie, made in one aggregate.
    """
    finite = F.col("ingestion_timestamp").isNotNull() & (F.col("popularity") > 0) & (F.col("popularity") < float("inf"))
    seen = silver.where(finite).groupBy("id", "ingestion_timestamp").agg(F.max("popularity").alias("popularity"))
    newest = silver.where(finite).agg(F.max("ingestion_timestamp")).scalar()
    cutoff = newest - F.expr(f"INTERVAL {int(days)} DAYS")
    age = (F.unix_micros(F.col("ingestion_timestamp").cast("timestamp")) - F.unix_micros(cutoff.cast("timestamp"))) / (86400 * 1e6)
    seen = seen.withColumns({"x": age, "y": F.log("popularity")})
    lines = seen.where("x < 0").groupBy("id").agg(
        F.count("*").alias("n"), F.avg("x").alias("x0"), F.avg("y").alias("y0"), (F.regr_sxy("y", "x") / (F.regr_sxx("y", "x") + DAMPING)).alias("slope")
    ).where(F.col("n") >= LEAST_OBSERVATIONS)
    log = F.col("y0") + F.col("slope") * (F.col("x") - F.col("x0"))
    held = F.greatest(F.least(log, F.lit(MOST_LOG)), F.lit(-MOST_LOG))
    return seen.where("x >= 0").join(lines, "id").select("id", "ingestion_timestamp", "popularity", F.exp(held).alias("forecast"))
