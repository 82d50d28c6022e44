"""Jobs that look at a flight beside the other flights around it: connections, and what came before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.operators.joins import sized_broadcast
from tarmac.plans.flights import cleaned_flights, raw_flights
from tarmac.session import work_dir
from tarmac.sources.files import write_parquet

#: Scheduled minutes between two flights that passengers can book as a connection.
CONNECTION_MINUTES = (45, 180)
#: Minutes that passengers need to change flights.
CHANGE_MINUTES = 30
HISTORY_DAYS = 28


def _minutes(hhmm: str) -> Column:
    """Minutes after midnight of an HHMM time; 2400 is 1440."""
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def _connections(arrivals: DataFrame, departures: DataFrame, keys: list[str]) -> DataFrame:
    """Per airport, connections between flights with equal ``keys`` and how many of them delays break.

    Flights with the same minute and delay are counted first, so repeated
    rows and busy airports do not multiply; the join is on whole hours.
    """
    shortest, longest = CONNECTION_MINUTES
    counted = lambda side, name: side.groupBy(*keys, F.col("minute").alias(f"{name}_minute"), F.col("delay").alias(f"{name}_delay")).agg(
        F.count("*").alias(f"{name}_n")
    )
    hour = lambda minute: F.floor(minute / 60)
    reached = F.explode(F.sequence(hour(F.col("in_minute") + shortest), hour(F.col("in_minute") + longest)))
    pairs = counted(arrivals, "in").withColumn("hour", reached).join(
        counted(departures, "out").withColumn("hour", hour(F.col("out_minute"))), on=[*keys, "hour"]
    )
    gap, n = F.col("out_minute") - F.col("in_minute"), F.col("in_n") * F.col("out_n")
    left = gap + F.col("out_delay") - F.col("in_delay")
    return pairs.filter(gap.between(shortest, longest)).groupBy("airport").agg(
        F.sum(n).alias("n"), F.sum(F.when(left < CHANGE_MINUTES, n).otherwise(0)).alias("missed")
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day connections within one airline per connecting airport, and the share that delays break.

    Flights back to where the passenger came from are no connections: they are
    counted apart and taken off, so no list of single connections is ever made.
    """
    timed = raw_flights(spark, data_dir).withColumns(
        {"carrier": F.col(cleaning.AIRLINE), "departure": _minutes("CRSDepTime"), "arrival": _minutes("CRSArrTime")}
    )
    rows = cleaning.clean_rows(timed).filter(F.col("carrier").isNotNull() & F.col("departure").isNotNull())

    def side(airport: str, other: str, minute: str, delay: str) -> DataFrame:
        return rows.filter((F.col("arrival") > F.col("departure")) | F.lit(minute == "departure")).select(
            "FlightDate",
            "carrier",
            F.col(airport).alias("airport"),
            F.col(other).alias("other"),
            F.col(minute).alias("minute"),
            F.col(delay).cast("double").alias("delay"),
        )

    arrivals = side("Dest", "Origin", "arrival", "ArrDelayMinutes")
    departures = side("Origin", "Dest", "departure", "DepDelayMinutes")
    keys = ["FlightDate", "carrier", "airport"]
    back = _connections(arrivals, departures, [*keys, "other"]).select("airport", (-F.col("n")).alias("n"), (-F.col("missed")).alias("missed"))
    total = _connections(arrivals, departures, keys).unionByName(back).groupBy("airport").agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    return total.filter("n > 0").withColumn("missed_rate", F.col("missed") / F.col("n"))


def _recent_rate(groups: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Late share per ``keys`` and day over the ``HISTORY_DAYS`` before it, from counted flights."""
    daily = groups.groupBy(*keys, "FlightDate").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("FlightDate")).rangeBetween(-HISTORY_DAYS, -1)
    return daily.select(*keys, "FlightDate", (F.sum("late").over(before) / F.sum("n").over(before)).alias(name))


def flight_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights with what was known before each: recent late shares and earlier departure delays that day.

    Flights are counted once per route, airline, day and hour; every feature
    comes from those counts, so no window runs over single flights.
    """
    clean = cleaned_flights(spark, data_dir).select(
        "FlightDate", "Origin", "Dest", cleaning.AIRLINE, "DepHour", "Delayed", "DepDelayMinutes"
    )
    counted = work_dir(spark, "flight_history_counts")
    write_parquet(
        clean.groupBy("FlightDate", "Origin", "Dest", cleaning.AIRLINE, "DepHour").agg(
            F.count("*").alias("n"), F.sum("Delayed").alias("late"), F.sum(F.col("DepDelayMinutes").cast("double")).alias("delay")
        ),
        counted,
    )
    groups = spark.read.parquet(counted)
    hourly = groups.filter("DepHour IS NOT NULL").groupBy("Origin", "FlightDate", "DepHour").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
    earlier = Window.partitionBy("Origin", "FlightDate").orderBy("DepHour").rowsBetween(Window.unboundedPreceding, -1)
    today = hourly.select("Origin", "FlightDate", "DepHour", (F.sum("delay").over(earlier) / F.sum("n").over(earlier)).alias("origin_delay_today"))
    return (
        clean.drop("DepDelayMinutes")
        .join(sized_broadcast(_recent_rate(groups, ["Origin"], "origin_rate")), on=["Origin", "FlightDate"], how="left")
        .join(sized_broadcast(_recent_rate(groups, ["Origin", "Dest"], "route_rate")), on=["Origin", "Dest", "FlightDate"], how="left")
        .join(sized_broadcast(_recent_rate(groups, [cleaning.AIRLINE], "airline_rate")), on=[cleaning.AIRLINE, "FlightDate"], how="left")
        .join(sized_broadcast(today), on=["Origin", "FlightDate", "DepHour"], how="left")
        .select(*clean.drop("DepDelayMinutes").columns, "origin_rate", "route_rate", "airline_rate", "origin_delay_today")
    )
