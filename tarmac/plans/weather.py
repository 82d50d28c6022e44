"""Jobs that build the airport weather feed and join it to the cleaned flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.parsing import is_missing, late_label, parse_iso_date, to_measure
from tarmac.operators import weather
from tarmac.operators.joins import sized_broadcast
from tarmac.operators import cleaning
from tarmac.plans.flights import cleaned_flights, cleaned_text_flights
from tarmac.session import read_table, work_dir
from tarmac.sources.csv import read_header_groups, union_by_name
from tarmac.sources.files import write_csv, write_parquet, write_partitioned

YEAR_START = "2020-01-01"
YEAR_END = "2020-12-31"


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport with coordinates and its single nearest station (haversine, R = 6371 km)."""
    airports = read_table(spark, data_dir, "airports")
    stations = read_table(spark, data_dir, "weather_stations")
    return weather.nearest_station(airports, stations)


def station_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2020 with and without any observation at each airport's nearest station."""
    pairs = nearest_station(spark, data_dir)
    obs = read_table(spark, data_dir, "weather_observations")
    return weather.station_day_coverage(pairs, obs, YEAR_START, YEAR_END)


def airport_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2020 observation of each airport's nearest station, tagged with the airport."""
    pairs = nearest_station(spark, data_dir)
    obs = read_table(spark, data_dir, "weather_observations")
    return weather.station_observations(pairs, obs, YEAR_START, YEAR_END)


def build_airport_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish the daily weather feed per airport.

    Writes ``feed_csv`` (headed CSV; nothing when the feed is empty) and
    ``skipped_airports`` (airports left out, with the reason: no coordinates
    or no station data in the year). Returns the feed.
    """
    out = out_dir or work_dir(spark, "build_airport_weather")
    airports = read_table(spark, data_dir, "airports")
    pairs = weather.nearest_station(airports, read_table(spark, data_dir, "weather_stations"))
    obs = read_table(spark, data_dir, "weather_observations")
    feed = weather.station_observations(pairs, obs, YEAR_START, YEAR_END)
    write_parquet(feed, f"{out}/feed")
    result = spark.read.parquet(f"{out}/feed")
    write_csv(result, f"{out}/feed_csv", skip_empty=True)
    with_data = result.select(F.col("Origin").alias("code")).distinct().withColumn("__has", F.lit(True))
    skipped = (
        airports.select("code")
        .join(pairs.select("code", "station"), on="code", how="left")
        .join(with_data, on="code", how="left")
        .filter(F.col("__has").isNull())
        .select(
            "code",
            "station",
            F.when(F.col("station").isNull(), F.lit("no coordinates")).otherwise(F.lit("no data in range")).alias("reason"),
        )
    )
    write_parquet(skipped, f"{out}/skipped_airports")
    return result


def latest_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched reading per station and day."""
    return weather.latest_readings(read_table(spark, data_dir, "weather_observations"))


def weather_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure: readings, nulls, null share, and stations that never report it."""
    latest = latest_station_readings(spark, data_dir)
    per_station = latest.groupBy("station").agg(
        F.count("*").alias("__rows"), *[F.count(m).alias(f"__nn_{m}") for m in weather.MEASURES]
    )
    totals = per_station.agg(
        F.sum("__rows").alias("__rows"),
        *[F.sum(f"__nn_{m}").alias(f"__nn_{m}") for m in weather.MEASURES],
        *[F.count_if(F.col(f"__nn_{m}") == 0).alias(f"__sw_{m}") for m in weather.MEASURES],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col("__rows").cast("long").alias("n_rows"),
                    (F.col("__rows") - F.col(f"__nn_{m}")).cast("long").alias("n_null"),
                    F.col(f"__sw_{m}").cast("long").alias("stations_without_value"),
                )
                for m in weather.MEASURES
            ]
        )
    )
    out = totals.select(rows.alias("r")).select("r.*")
    return out.select(
        "measure", "n_rows", "n_null", (F.col("n_null") / F.col("n_rows")).alias("null_share"), "stations_without_value"
    )


def normalize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical daily weather, one row per airport and day, latest fetch wins."""
    return weather.normalize_weather(airport_weather_feed(spark, data_dir))


def load_weather_feeds(spark: SparkSession, files: list[str]) -> DataFrame:
    """Canonical daily weather from headed CSV feeds that name their columns differently.

    Each feed is mapped to the canonical names on its own, since ``station``
    means the airport only in a feed without an Origin column. Then the latest
    fetch per airport and day wins over all feeds.
    """
    measures = [name for m in weather.MEASURES for name in (m, *weather.ALIASES.get(m, ()))]
    texts = ["date", *weather.ALIASES["date"], "Origin", "station"]
    schema = StructType.fromDDL(", ".join([*(f"{t} string" for t in texts), *(f"{m} double" for m in measures), "fetched_at timestamp_ntz"]))
    feeds = [weather.harmonize_columns(feed, keep=["fetched_at"]) for feed in read_header_groups(spark, files, schema)]
    return weather.normalize_weather(union_by_name(feeds))


def merged_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights with origin and destination weather joined, before any gap filling."""
    return weather.join_weather(cleaned_flights(spark, data_dir), normalize_weather(spark, data_dir))


def _merged(spark: SparkSession, data_dir: str, scope=()) -> DataFrame:
    # The weather is joined and filled on rows with the airline as text, and
    # the airline is encoded last with a dictionary fitted on the cleaned rows,
    # so the median passes do not carry the dictionary join.
    text_rows = cleaned_text_flights(spark, data_dir)
    merged = weather.merge_weather(text_rows, normalize_weather(spark, data_dir), scope=scope)
    return cleaning.encode_airline(merged, cleaning.airline_dictionary(text_rows))


def merged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights with weather at both ends, gaps filled by month then overall medians."""
    return _merged(spark, data_dir)


def merge_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge and fill weather for every cleaned flight; write the table as Parquet and return it."""
    out = out_dir or work_dir(spark, "merge_weather")
    write_parquet(merged_flights(spark, data_dir), f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def merge_weather_by_origin(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge weather with gaps filled within each origin; write one folder per origin.

    Writes ``merged_by_origin`` (partitioned by Origin, replaced on rerun) and
    ``origins`` (the sorted distinct origins written). Returns the rows read
    back from the partitioned table.
    """
    out = out_dir or work_dir(spark, "merge_weather_by_origin")
    merged = _merged(spark, data_dir, scope=("Origin",))
    schema = merged.schema
    write_partitioned(merged, f"{out}/merged_by_origin", "Origin")
    result = spark.read.schema(schema).parquet(f"{out}/merged_by_origin")
    write_parquet(result.select("Origin").distinct().orderBy("Origin"), f"{out}/origins")
    return result.select(*schema.names)


def weather_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the 20 merged weather columns carry any value (and so stay as features)."""
    merged = merged_flights(spark, data_dir)
    counts = merged.agg(*[F.count(c).alias(c) for c in weather.WEATHER_COLUMNS])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("n_values"), F.lit(i).alias("position"))
                for i, c in enumerate(weather.WEATHER_COLUMNS)
            ]
        )
    )
    out = counts.select(rows.alias("r")).select("r.*")
    return out.select("column", "n_values", (F.col("n_values") > 0).alias("kept"))


def flights_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: flights, and those with no origin or no destination weather on their date."""
    flights = cleaned_flights(spark, data_dir).select("FlightDate", "Origin", "Dest")
    daily = normalize_weather(spark, data_dir).select("date", "Origin")
    keys = sized_broadcast(daily.select(F.col("date").alias("__date"), F.col("Origin").alias("__code")))
    o = flights.join(
        keys.withColumn("__has_o", F.lit(True)),
        (flights["FlightDate"] == keys["__date"]) & (flights["Origin"] == keys["__code"]),
        "left",
    ).select("FlightDate", "Origin", "Dest", "__has_o")
    d = o.join(
        keys.withColumn("__has_d", F.lit(True)),
        (o["FlightDate"] == keys["__date"]) & (o["Dest"] == keys["__code"]),
        "left",
    ).select("Origin", "__has_o", "__has_d")
    return d.groupBy("Origin").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("__has_o").isNull()).alias("no_origin_weather"),
        F.count_if(F.col("__has_d").isNull()).alias("no_dest_weather"),
    )


def monthly_weather_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-month medians of the merged weather columns before filling.

    Mergeable quantile sketches (relative rank error 1e-4) replace the exact
    median where a column has too many distinct values to count exactly.
    """
    joined = merged_unfilled(spark, data_dir)
    agg = joined.groupBy("Month").agg(
        *[F.count(c).alias(f"__n_{c}") for c in weather.WEATHER_COLUMNS],
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, 10000).alias(f"__m_{c}") for c in weather.WEATHER_COLUMNS],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"__n_{c}").cast("long").alias("n_values"),
                    F.col(f"__m_{c}").cast("double").alias("median_approx"),
                )
                for c in weather.WEATHER_COLUMNS
            ]
        )
    )
    return agg.select("Month", rows.alias("r")).select("Month", "r.*")


def origin_weather_effect(
    spark: SparkSession, data_dir: str, heavy_prcp_mm: float = 10.0, strong_gust_kmh: float = 50.0
) -> DataFrame:
    """Late share per origin on days with and without heavy precipitation or strong gusts there.

    Days without a weather row, or with neither measure, count as unknown.
    """
    limits = (F.col("prcp") >= heavy_prcp_mm, F.col("wpgt") >= strong_gust_kmh)
    severe = F.when(F.coalesce(*limits).isNotNull(), F.coalesce(limits[0], F.lit(False)) | F.coalesce(limits[1], F.lit(False)))
    daily = normalize_weather(spark, data_dir).select(F.col("date").alias("FlightDate"), "Origin", severe.alias("severe"))
    flights = cleaned_text_flights(spark, data_dir).select("FlightDate", "Origin", F.col("Delayed").cast("double").alias("late"))
    severe = F.col("severe")
    return flights.join(sized_broadcast(daily), on=["FlightDate", "Origin"], how="left").groupBy("Origin").agg(
        F.count_if(severe).alias("n_severe"),
        F.avg(F.when(severe, F.col("late"))).alias("rate_severe"),
        F.count_if(~severe).alias("n_calm"),
        F.avg(F.when(~severe, F.col("late"))).alias("rate_calm"),
        F.count_if(severe.isNull()).alias("n_unknown"),
    )


def airport_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled, cancelled, diverted, flown and late flights per origin and day, beside that day's weather."""
    raw = read_table(spark, data_dir, "flight_records")
    cancelled, diverted = cleaning.flagged(raw, ("Cancelled",)), cleaning.flagged(raw, ("Diverted",))
    flown = cleaning.cleaning_stage(raw) == cleaning.STAGE_KEPT
    late = late_label(to_measure("ArrDelayMinutes", dict(raw.dtypes)["ArrDelayMinutes"]), cleaning.DELAY_THRESHOLD) == 1
    days = (
        raw.filter(~is_missing("Origin"))
        .select("Origin", parse_iso_date("FlightDate").alias("FlightDate"), cancelled.alias("cancelled"),
                (~cancelled & diverted).alias("diverted"), flown.alias("flown"), (flown & late).alias("late"))
        .filter(F.col("FlightDate").isNotNull())
        .groupBy("Origin", "FlightDate")
        .agg(F.count("*").alias("scheduled"), *[F.count_if(F.col(c)).alias(c) for c in ("cancelled", "diverted", "flown", "late")])
    )
    daily = normalize_weather(spark, data_dir).withColumnRenamed("date", "FlightDate")
    return days.join(sized_broadcast(daily), on=["Origin", "FlightDate"], how="left")


def station_fallback_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily weather per airport from its nearest station that has readings in the year.

    ``fallback`` marks airports whose nearest station has none, so another one
    stands in. Written below ``fallback_feed``, apart from the plain feed.
    """
    out = out_dir or work_dir(spark, "station_fallback_weather")
    airports, stations = read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "weather_stations")
    obs = read_table(spark, data_dir, "weather_observations")
    reporting = obs.filter(weather.year_window("time", YEAR_START, YEAR_END)).select("station")
    pairs = weather.nearest_station(airports, stations.join(reporting, on="station", how="left_semi"))
    nearest = weather.nearest_station(airports, stations).select("code", F.col("station").alias("nearest"))
    matched = pairs.join(nearest, on="code").select(
        F.col("code").alias("Origin"), "distance_km", (F.col("station") != F.col("nearest")).alias("fallback")
    )
    feed = weather.station_observations(pairs, obs, YEAR_START, YEAR_END).join(sized_broadcast(matched), on="Origin")
    write_parquet(feed.select("date", "Origin", "station", "distance_km", "fallback", *weather.MEASURES, "fetched_at"), f"{out}/fallback_feed")
    return spark.read.parquet(f"{out}/fallback_feed")
