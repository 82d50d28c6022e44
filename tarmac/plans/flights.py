"""Jobs over the flight records: cleaning, its audit and quarantine, and the profile tables.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. Jobs that publish files write them below the session's
checkpoint folder (see :func:`tarmac.session.work_dir`) unless an output
folder is given, and return the rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.parsing import is_missing, late_label
from tarmac.operators import cleaning, profiles, ranking
from tarmac.session import read_table, work_dir
from tarmac.sources.csv import read_csv_by_header
from tarmac.sources.files import write_csv, write_parquet

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
PAIR_SAMPLE_SIZE = 10_000
TIME_CUTOFF = "2020-11-01"
TOP_K = 10


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def cleaned_text_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with the airline still as its raw text."""
    return cleaning.clean_rows(raw_flights(spark, data_dir))


def cleaned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled rows with the airline encoded, computed lazily from the raw table."""
    return cleaning.encode_airline(cleaned_text_flights(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw records and publish the result.

    Writes, below ``out_dir``: ``flights`` (Parquet, replaced on rerun),
    ``flights_csv`` (the same rows as headed CSV), ``sample_1pct_csv`` (the
    exact 1% sample), ``airline_dictionary`` (carrier text to code, kept with
    the output so later runs can encode the same way) and ``audit`` (the
    cleaning counts). Returns the cleaned rows read back from Parquet.
    """
    return publish_clean_flights(raw_flights(spark, data_dir), out_dir or work_dir(spark, "clean_flights"))


def clean_csv_flights(spark: SparkSession, files: list[str], schema: StructType, out_dir: str | None = None) -> DataFrame:
    """Clean headed CSV files of flight records as :func:`clean_flights` cleans a table.

    Columns are matched by name, missing-value tokens are NULL in every column,
    and quoted fields may hold line breaks. The files are parsed once, into a
    Parquet copy that all cleaning steps read.
    """
    parsed = work_dir(spark, "parsed_flights")
    write_parquet(read_csv_by_header(spark, files, schema, line_breaks=True), parsed)
    return publish_clean_flights(spark.read.parquet(parsed), out_dir or work_dir(spark, "clean_csv_flights"))


def publish_clean_flights(raw: DataFrame, out: str) -> DataFrame:
    """Clean ``raw`` and write the tables that :func:`clean_flights` names below ``out``."""
    spark = raw.sparkSession
    text_rows = cleaning.clean_rows(raw)
    write_parquet(cleaning.airline_dictionary(text_rows), f"{out}/airline_dictionary")
    dictionary = spark.read.parquet(f"{out}/airline_dictionary")
    write_parquet(cleaning.encode_airline(text_rows, dictionary), f"{out}/flights")
    result = spark.read.parquet(f"{out}/flights")
    write_csv(result, f"{out}/flights_csv")
    write_csv(ranking.exact_fraction_sample(result, SAMPLE_FRACTION, SAMPLE_SEED), f"{out}/sample_1pct_csv")
    write_parquet(cleaning.cleaning_audit(raw), f"{out}/audit")
    return result


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped as incomplete / cancelled or diverted / bad date, kept; late share."""
    return cleaning.cleaning_audit(raw_flights(spark, data_dir))


def incomplete_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rows missing a required field; all raw columns are written to their own table."""
    out = out_dir or work_dir(spark, "incomplete_flights")
    write_parquet(cleaning.incomplete_rows(raw_flights(spark, data_dir)), f"{out}/quarantine")
    q = spark.read.parquet(f"{out}/quarantine")
    return q.select("FlightDate", "Origin", "Dest", "ArrDelayMinutes", "missing")


def unparsable_delay_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay texts that pass the missing filter but are not numbers (cleaning makes them 0)."""
    return cleaning.unparsable_values(raw_flights(spark, data_dir), "ArrDelayMinutes")


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival delay value: rows, and the strict (> 15) and inclusive (>= 15) labels."""
    clean = cleaned_text_flights(spark, data_dir)
    counts = clean.groupBy(F.col("ArrDelayMinutes").alias("arr_delay")).agg(F.count("*").alias("n"))
    return counts.select(
        "arr_delay",
        "n",
        late_label("arr_delay", cleaning.DELAY_THRESHOLD, inclusive=False).alias("delayed_strict"),
        late_label("arr_delay", cleaning.DELAY_THRESHOLD, inclusive=True).alias("delayed_inclusive"),
    )


def airline_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier text to code as cleaning applies it, with kept-row counts."""
    return cleaning.airline_dictionary(cleaned_text_flights(spark, data_dir))


def flight_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once (all columns equal, NULLs equal), with their copies."""
    shown = [
        "FlightDate",
        "IATA_Code_Operating_Airline",
        "Flight_Number_Operating_Airline",
        "Origin",
        "Dest",
        "CRSDepTime",
    ]
    return cleaning.duplicate_rows(raw_flights(spark, data_dir), shown)


def flight_sample_1pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 1% of cleaned rows (half to even), repeatable under any partitioning."""
    return ranking.exact_fraction_sample(cleaned_flights(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def delay_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.label_rate(cleaned_text_flights(spark, data_dir))


def delay_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rate_by(cleaned_text_flights(spark, data_dir), ["Month"], percent=True)


def delay_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rate_by(cleaned_text_flights(spark, data_dir), ["DayOfWeek"], percent=True)


def delay_rate_top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate for the ten busiest origins, by Origin ascending."""
    return profiles.rate_by_top_groups(cleaned_text_flights(spark, data_dir), "Origin", TOP_K)


def top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    top = profiles.top_k_counts(cleaned_text_flights(spark, data_dir), "Origin", TOP_K)
    return top.select("rank", "Origin", "n")


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    top = profiles.top_k_counts(cleaned_text_flights(spark, data_dir), "Dest", TOP_K)
    return top.select("rank", "Dest", "n")


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent airline codes (NULL airlines share code 0), with delay rates."""
    key = cleaning.AIRLINE
    top = profiles.top_k_counts(
        cleaned_flights(spark, data_dir), key, TOP_K, extra_aggs=[F.avg(F.col("Delayed").cast("double")).alias("delay_rate")]
    )
    return top.select("rank", key, "n", "delay_rate")


def distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct origins, flagged when the code has a row in the airport table."""
    origins = cleaned_text_flights(spark, data_dir).select("Origin").distinct()
    codes = read_table(spark, data_dir, "airports").select(F.col("code").alias("Origin")).distinct()
    known = origins.join(codes.withColumn("in_airports", F.lit(True)), on="Origin", how="left")
    return known.select("Origin", F.coalesce("in_airports", F.lit(False)).alias("in_airports")).orderBy("Origin")


def delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.pearson(cleaned_text_flights(spark, data_dir), "DepDelayMinutes", "ArrDelayMinutes")


def delay_pair_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """min(10,000, n) departure/arrival delay pairs of cleaned rows, repeatable."""
    pairs = cleaned_text_flights(spark, data_dir)
    chosen = ranking.exact_size_sample(pairs, PAIR_SAMPLE_SIZE, SAMPLE_SEED)
    return chosen.select("DepDelayMinutes", "ArrDelayMinutes")


def keep_top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.keep_top_groups(cleaned_flights(spark, data_dir), "Origin", TOP_K)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test split of cleaned rows that keeps the late share, seed 42."""
    return ranking.stratified_split(cleaned_flights(spark, data_dir), "Delayed", 0.2, SAMPLE_SEED)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.time_split(cleaned_flights(spark, data_dir), "FlightDate", TIME_CUTOFF)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and late share of the train and test parts of the time split."""
    split = ranking.time_split(cleaned_text_flights(spark, data_dir), "FlightDate", TIME_CUTOFF)
    return profiles.rate_by(split, ["split"])


def delay_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rate_by(cleaned_text_flights(spark, data_dir), ["DepHour"])


def delay_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned_text_flights(spark, data_dir)
    agg = clean.groupBy("Origin", "Dest").agg(
        F.count("*").alias("n"),
        F.sum(F.col("Delayed").cast("long")).cast("long").alias("late"),
        F.avg(F.col("ArrDelayMinutes").cast("double")).alias("mean_arr_delay"),
    )
    return agg.select("Origin", "Dest", "n", "late", (F.col("late") / F.col("n")).alias("rate"), "mean_arr_delay")


def delay_rate_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rate_by(cleaned_flights(spark, data_dir), [cleaning.AIRLINE, "Month"])


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes by cause per airline code and month."""
    causes = {
        "carrier": "CarrierDelay",
        "weather": "WeatherDelay",
        "nas": "NASDelay",
        "security": "SecurityDelay",
        "late_aircraft": "LateAircraftDelay",
    }
    clean = cleaned_flights(spark, data_dir)
    return clean.groupBy(cleaning.AIRLINE, "Month").agg(
        F.count("*").alias("n"),
        F.sum(F.col("Delayed").cast("long")).cast("long").alias("late_n"),
        *[F.sum(F.col(src).cast("double")).alias(name) for name, src in causes.items()],
    )


def delay_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of arrival delay per origin, from mergeable sketches."""
    clean = cleaned_text_flights(spark, data_dir)
    return profiles.approx_quantiles_by(clean, "Origin", "ArrDelayMinutes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def exploration_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four tables behind the exploratory charts: monthly and weekday rates,
    the busiest origins' rates, and the delay-pair sample."""
    return {
        "delay_rate_by_month": delay_rate_by_month(spark, data_dir),
        "delay_rate_by_weekday": delay_rate_by_weekday(spark, data_dir),
        "delay_rate_top_origins": delay_rate_top_origins(spark, data_dir),
        "delay_pair_sample": delay_pair_sample(spark, data_dir),
    }


def delay_rate_by_distance_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, late count and late share per 250-mile distance band (DistanceGroup)."""
    return profiles.rate_by(cleaned_text_flights(spark, data_dir), ["DistanceGroup"])


def aircraft_previous_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights beside the arrival delay of the same aircraft's previous flight that day.

    The previous flight has the greatest scheduled departure below the row's
    own; among several at that time the longest delay counts. It is NULL for
    the first flight of the day and where the aircraft or the time is missing.
    """
    raw = raw_flights(spark, data_dir)
    rows = cleaning.clean_rows(raw.withColumns({"tail": F.col("Tail_Number"), "departure": F.col("CRSDepTime")}))
    unknown = is_missing("tail")
    # Flights of unknown aircraft have no previous one; a hash keeps them from piling up in one group a day.
    apart = F.when(unknown, F.xxhash64("Origin", "Dest", "departure"))
    earlier = Window.partitionBy("FlightDate", "tail", apart).orderBy("departure").rangeBetween(Window.unboundedPreceding, -1)
    arrival = F.when(F.col("departure").isNotNull(), F.struct("departure", "ArrDelayMinutes"))
    previous = F.max(arrival).over(earlier)["ArrDelayMinutes"]
    return rows.select(
        "FlightDate",
        F.col("tail").alias("Tail_Number"),
        F.col("departure").alias("CRSDepTime"),
        "Origin",
        "Dest",
        "ArrDelayMinutes",
        "Delayed",
        F.when(~unknown & F.col("departure").isNotNull(), previous).alias("prev_arr_delay"),
    )
