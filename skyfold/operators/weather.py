"""What the stored forecasts say about the weather, and how good they were."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions import casts
from skyfold.functions import jsontext as J
from skyfold.operators import conform, nested

HOUR = 3600


def daily_weather(history: DataFrame) -> DataFrame:
    """One row per location and forecast date, from the newest rows stored for each hour.

    Expired versions count too: an hour whose forecast was replaced by one for later days
    keeps its last forecast. Repeated rows change nothing. Missing values are left out.
    """
    day = [*spec.LOCATION_KEY, "forecast_date"]
    loads = history.groupBy(*day, "time", "dw_create_ts").agg(
        F.min("temp_c").alias("coldest"),
        F.max("temp_c").alias("warmest"),
        *[F.max(c).alias(c) for c in ("gust_kph", "precip_mm", "will_it_rain")],
        F.collect_set("wind_dir").alias("winds"),
    )
    newest = F.max("dw_create_ts").over(Window.partitionBy(*spec.LOCATION_KEY, "time"))
    hours = loads.withColumn("newest", newest).where(F.col("dw_create_ts").eqNullSafe(F.col("newest")))
    days = hours.groupBy(*day).agg(
        F.count("time").alias("hours"),
        F.min("coldest").alias("min_temp_c"),
        F.max("warmest").alias("max_temp_c"),
        F.max("gust_kph").alias("max_gust_kph"),
        F.sum("precip_mm").cast("decimal(22,2)").alias("precip_mm"),
        F.count_if(F.col("will_it_rain") == 1).alias("rain_hours"),
        F.flatten(F.collect_list("winds")).alias("winds"),
    )
    return days.withColumn("wind_dir", _most_frequent(F.col("winds"))).drop("winds")


def _most_frequent(values: Column) -> Column:
    """The value found most often in an array, the first in order of those found equally often."""
    counted = F.transform(
        F.array_distinct(values), lambda v: F.struct((-F.size(F.filter(values, lambda x: x == v))).alias("n"), v.alias("v"))
    )
    return F.array_min(counted)["v"]


def _number(value: Column, path: str) -> Column:
    """The JSON number at ``path``; NULL for anything else, numbers sent as text included."""
    kind = F.schema_of_variant(J.member(value, path))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, path, "double"))


def _string(value: Column, path: str) -> Column:
    return F.when(F.schema_of_variant(J.member(value, path)) == "STRING", J.member_text(value, path))


def forecast_pairs(raw: DataFrame) -> DataFrame:
    """Temperature forecasts with what later documents observed: ``country, region, issued, start, at, forecast, observed``.

    ``level`` is the mean of all temperatures forecast for the location at that issue.

    A forecast meets each observation of its location that lies in its hour and after its
    issue; times are epoch seconds. A document that was loaded again changes nothing.
    """
    doc = F.col("doc")
    documents = raw.select(J.parse("src_json").alias("doc")).select(
        _string(doc, "$.location.country").alias("country"),
        _string(doc, "$.location.region").alias("region"),
        _number(doc, "$.location.localtime_epoch").alias("issued"),
        _number(doc, "$.current.last_updated_epoch").alias("at"),
        _number(doc, "$.current.temp_c").alias("observed"),
        nested.all_hours(doc).alias("hours"),
    )
    observations = (
        documents.select(*spec.LOCATION_KEY, "at", "observed").dropna().distinct()
        .withColumn("slot", F.floor(F.col("at") / HOUR))
    )
    # An hour that starts between two full hours of the clock lies in two slots.
    start = F.col("start") / HOUR
    forecasts = (
        documents.select(*spec.LOCATION_KEY, "issued", F.explode("hours").alias("hour"))
        .select(*spec.LOCATION_KEY, "issued", _number(F.col("hour"), "$.time_epoch").alias("start"),
                _number(F.col("hour"), "$.temp_c").alias("forecast"))
        .dropna().distinct()
        .withColumn("level", F.avg("forecast").over(Window.partitionBy(*spec.LOCATION_KEY, "issued")))
        .withColumn("slot", F.explode(F.sequence(F.floor(start), F.ceil(start))))
    )
    return forecasts.join(observations, [*spec.LOCATION_KEY, "slot"]).where(
        (F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + HOUR) & (F.col("at") > F.col("issued"))
    ).drop("slot")


def forecast_accuracy(raw: DataFrame) -> DataFrame:
    """Errors of temperature forecasts by lead time, against what later documents observed."""
    pairs = forecast_pairs(raw)
    error = F.col("forecast") - F.col("observed")
    return pairs.groupBy(F.floor((F.col("at") - F.col("issued")) / HOUR).cast("int").alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.count_if(error > 0).alias("too_warm"),
        F.count_if(error < 0).alias("too_cold"),
    )


def learn_correction(pairs: DataFrame) -> DataFrame:
    """How temperature forecasts err, in one row: ``offset`` and ``slope``, learned from ``pairs`` of them.

    The error grows with how far an hour's forecast is from the level of its day: forecasts that
    swing too much between day and night have a negative slope.
    """
    error, swing = F.col("observed") - F.col("forecast"), F.col("forecast") - F.col("level")
    return pairs.agg(
        F.coalesce(F.regr_intercept(error, swing), F.avg(error), F.lit(0.0)).alias("offset"),
        F.coalesce(F.regr_slope(error, swing), F.lit(0.0)).alias("slope"),
        F.count(F.lit(1)).alias("pairs"),
    )


def corrected_temperature(learned: Row) -> Column:
    """The forecast temperature corrected by what :func:`learn_correction` found."""
    return F.col("forecast") + F.lit(learned.offset) + F.lit(learned.slope) * (F.col("forecast") - F.col("level"))


def rain_spells(history: DataFrame) -> DataFrame:
    """Unbroken spells of forecast rain: consecutive hours of a location whose newest forecast is wet.

    An hour that isn't wet ends a spell, as does a gap of more than an hour. Expired versions count too.
    """
    place = Window.partitionBy(*spec.LOCATION_KEY).orderBy("time")
    loads = history.where("time is not null").groupBy(*spec.LOCATION_KEY, "time", "dw_create_ts").agg(
        F.coalesce(F.bool_or(F.col("will_it_rain") == 1), F.lit(False)).alias("wet"),
        F.max("precip_mm").alias("precip_mm"),
        F.max("gust_kph").alias("gust_kph"),
    )
    newest = loads.groupBy(*spec.LOCATION_KEY, "time").agg(
        F.max(F.struct("dw_create_ts", "wet", "precip_mm", "gust_kph")).alias("hour")
    )
    hours = newest.select(*spec.LOCATION_KEY, "time", "hour.wet", "hour.precip_mm", "hour.gust_kph")
    goes_on = F.lag("wet").over(place) & (F.col("time") <= F.lag("time").over(place) + F.expr("interval 1 hour"))
    starts = hours.withColumn("starts", ~F.coalesce(goes_on, F.lit(False))).withColumn("spell", F.count_if("starts").over(place))
    return (
        starts.where("wet")
        .groupBy(*spec.LOCATION_KEY, "spell")
        .agg(
            F.min("time").alias("starts"),
            F.max("time").alias("ends"),
            F.count("time").alias("hours"),
            F.sum("precip_mm").cast("decimal(22,2)").alias("precip_mm"),
            F.max("gust_kph").alias("max_gust_kph"),
        )
        .drop("spell")
    )


#: Quantities in two units: a column, the one it is worked out from, and by which factor and offset.
UNIT_PAIRS = {
    **{q: (f"{q}_f", f"{q}_c", "1.8", "32") for q in ("temp", "feelslike", "dewpoint", "heatindex", "windchill")},
    **{q: (f"{q}_kph", f"{q}_mph", "1.609344", "0") for q in ("wind", "gust")},
}


def unit_mismatches(flat: DataFrame) -> DataFrame:
    """Files in which a quantity's values in two units differ by more than half a degree or km/h.

    Such a wrong number casts well and would reach HISTORY unnoticed.
    """
    def pair(quantity: str) -> Column:
        value, other, factor, offset = UNIT_PAIRS[quantity]
        expected = casts.to_decimal(F.col(other)) * F.lit(Decimal(factor)) + F.lit(Decimal(offset))
        return F.struct(F.lit(quantity).alias("quantity"), F.abs(casts.to_decimal(F.col(value)) - expected).alias("difference"))

    rows = conform.with_load_date(conform.require_not_null(flat))
    pairs = rows.select(conform.LOAD_DATE, "filename", F.inline(F.array(*map(pair, UNIT_PAIRS)))).where("difference is not null")
    return (
        pairs.groupBy(conform.LOAD_DATE, "filename", "quantity")
        .agg(
            F.count("difference").alias("pairs"),
            F.count_if(F.col("difference") > F.lit(Decimal("0.5"))).alias("mismatches"),
            F.max("difference").cast("double").alias("max_difference"),
        )
        .where("mismatches > 0")
    )


# ---- The daily weather of the forecast_history table in SQL -----------------------------------

DAILY_WEATHER_SQL = """
WITH newest AS (
    SELECT * FROM forecast_history
    QUALIFY dw_create_ts IS NOT DISTINCT FROM max(dw_create_ts) OVER (PARTITION BY country, region, time)
), hours AS (
    SELECT country, region, forecast_date, time, min(temp_c) AS low, max(temp_c) AS high, max(gust_kph) AS gust,
        max(precip_mm) AS precip, max(will_it_rain) AS rain
    FROM newest GROUP BY ALL
), winds AS (
    SELECT country, region, forecast_date, wind_dir FROM newest WHERE wind_dir IS NOT NULL
    GROUP BY country, region, forecast_date, wind_dir
    QUALIFY row_number() OVER (PARTITION BY country, region, forecast_date ORDER BY count(DISTINCT time) DESC, wind_dir) = 1
)
SELECT h.country, h.region, h.forecast_date, count(h.time) AS hours, min(low) AS min_temp_c, max(high) AS max_temp_c,
    max(gust) AS max_gust_kph, sum(precip) AS precip_mm, count(*) FILTER (rain = 1) AS rain_hours, any_value(w.wind_dir) AS wind_dir
FROM hours h LEFT JOIN winds w USING (country, region, forecast_date)
GROUP BY h.country, h.region, h.forecast_date
"""

# ---- Rain spells of forecast_history, and unit mismatches of flat_forecasts, in SQL ----------------

RAIN_SPELLS_SQL = """
WITH hours AS (
    SELECT country, region, time, coalesce(bool_or(will_it_rain = 1), false) AS wet, max(precip_mm) AS precip, max(gust_kph) AS gust
    FROM (SELECT * FROM forecast_history
        QUALIFY dw_create_ts IS NOT DISTINCT FROM max(dw_create_ts) OVER (PARTITION BY country, region, time))
    GROUP BY ALL
), wet_hours AS (
    SELECT *, count(*) FILTER (NOT coalesce(before_wet AND time - before <= INTERVAL 1 HOUR, false))
        OVER (PARTITION BY country, region ORDER BY time) AS spell
    FROM (SELECT *, lag(wet) OVER w AS before_wet, lag(time) OVER w AS before
        FROM hours WINDOW w AS (PARTITION BY country, region ORDER BY time))
)
SELECT country, region, min(time) AS starts, max(time) AS ends, count(*) AS hours, sum(precip) AS precip_mm, max(gust) AS max_gust_kph
FROM wet_hours WHERE wet GROUP BY country, region, spell
"""

_DIFFERENCES = " UNION ALL ".join(
    f"SELECT dw_createts, filename, '{q}' AS quantity, abs(try_cast({a} AS DECIMAL(12,2))"
    f" - (CAST({factor} AS DECIMAL(9,6)) * try_cast({b} AS DECIMAL(12,2)) + {offset})) AS d FROM kept"
    for q, (a, b, factor, offset) in UNIT_PAIRS.items()
)
UNIT_MISMATCHES_SQL = f"""
WITH kept AS (
    SELECT * FROM flat_forecasts
    WHERE country IS NOT NULL AND region IS NOT NULL AND local_time IS NOT NULL AND time IS NOT NULL
)
SELECT CAST(dw_createts AT TIME ZONE 'UTC' AS DATE) AS load_date, filename, quantity, count(d) AS pairs,
    count(*) FILTER (d > 0.5) AS mismatches, CAST(max(d) AS DOUBLE) AS max_difference
FROM ({_DIFFERENCES}) GROUP BY ALL HAVING mismatches > 0
"""
