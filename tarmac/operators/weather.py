"""Weather: nearest stations, daily observations per airport, normalisation, joins and gap filling.

The weather dimension is small (airports x days) next to the flights, so it
is joined with a size-checked broadcast and the flights are never shuffled
for it. Weather depends only on airport and day, so the medians that fill its
gaps come from the daily readings, each weighted by its number of flights: the
flights are counted once and no median ever runs over them.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import sized_broadcast
from tarmac.session import ensure_checkpointing

EARTH_RADIUS_KM = 6371.0

# The ten daily measures, in canonical order.
MEASURES = ("tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun")
DEST_PREFIX = "dest_"
WEATHER_COLUMNS = MEASURES + tuple(DEST_PREFIX + m for m in MEASURES)

# Alternative feed column names and the canonical name each maps to. When
# several names map to one column, the first non-null value in this order
# wins: the canonical name first, then the aliases as listed.
ALIASES = {
    "date": ("time",),
    "wspd": ("wsp", "ws"),
    "wdir": ("wd",),
    "wpgt": ("gust",),
}


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere; longitudes wrap across the 180 degree meridian."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cells(lat: Column, lon: Column, level: int) -> tuple[Column, Column]:
    """Grid cell of a point at a level: cells are 360 / 2**level degrees wide."""
    size = 360.0 / (2**level)
    n_lon = 2**level
    n_lat = max(1, 2 ** (level - 1))
    cy = F.least(F.floor((lat + 90.0) / size), F.lit(n_lat - 1)).cast("int")
    cx = F.pmod(F.floor((lon + 180.0) / size).cast("int"), F.lit(n_lon))
    return cy, cx


def _covered_km(lat: Column, level: int) -> Column:
    """Distance within which every station lies in the 3x3 cells around a point.

    A point within angular distance d of latitude phi differs in longitude by
    at most asin(sin d / cos phi), so the neighbourhood (one cell of size c
    each way) covers d <= asin(cos phi * sin c). Only a grid of at most two
    cells around the globe has every station in the neighbourhood.
    """
    if level <= 1:
        return F.lit(float("inf"))
    size = math.radians(360.0 / (2**level))
    cover = F.asin(F.cos(F.radians(lat)) * F.lit(math.sin(size)))
    return cover * F.lit(EARTH_RADIUS_KM) * F.lit(1 - 1e-9)


def nearest_station(
    points: DataFrame,
    stations: DataFrame,
    point_key: str = "code",
    station_key: str = "station",
    finest_level: int | None = None,
    coarsest_level: int = 2,
) -> DataFrame:
    """For each point with coordinates, the nearest station by haversine distance.

    Returns (point_key, station_key, distance_km). Ties go to the lowest
    station id. Instead of pairing every point with every station, points
    and stations are placed on a grid; each point is compared only with the
    stations in its 3x3 cell neighbourhood (an equi-join on cell ids). A
    point is settled when its best distance lies inside the radius that the
    neighbourhood is guaranteed to cover; the others move to a grid twice as
    coarse. The last level holds every station in one cell, so each point is
    settled exactly.
    """
    pts = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col(point_key).alias("__pt"), F.col("lat").alias("__plat"), F.col("lon").alias("__plon")
    )
    sts = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col(station_key).alias("__st"), F.col("lat").alias("__slat"), F.col("lon").alias("__slon")
    )
    ensure_checkpointing(pts.sparkSession)
    if finest_level is None:
        # About one station per few cells at the start, a little finer because
        # stations cluster near the points they serve.
        n_st = max(1, sts.count())
        finest_level = int(min(12, max(coarsest_level, round((math.log2(max(n_st / 4, 1)) + 1) / 2) + 2)))
    # Each level's inputs are checkpointed so the plan does not grow with the levels.
    remaining = pts.checkpoint()
    settled: list[DataFrame] = []
    levels = list(range(finest_level, coarsest_level - 1, -1)) + [0]
    for level in levels:
        if remaining.isEmpty():
            break
        cy, cx = _cells(F.col("__slat"), F.col("__slon"), level)
        st_cells = sts.select("__st", "__slat", "__slon", cy.alias("__cy"), cx.alias("__cx"))
        pcy, pcx = _cells(F.col("__plat"), F.col("__plon"), level)
        n_lon = 2**level
        offsets = F.array(
            *[
                F.struct((pcy + dy).alias("__cy"), F.pmod(pcx + dx, F.lit(n_lon)).alias("__cx"))
                for dy in (-1, 0, 1)
                for dx in (-1, 0, 1)
            ]
        )
        around = (
            remaining.select("__pt", "__plat", "__plon", F.explode(F.array_distinct(offsets)).alias("__cell"))
            .select("__pt", "__plat", "__plon", "__cell.__cy", "__cell.__cx")
        )
        cand = around.join(st_cells, on=["__cy", "__cx"], how="inner").withColumn(
            "__d", haversine_km(F.col("__plat"), F.col("__plon"), F.col("__slat"), F.col("__slon"))
        )
        best = cand.groupBy("__pt", "__plat").agg(
            F.min_by(F.struct("__st", "__d"), F.struct("__d", "__st")).alias("__best")
        )
        found = best.filter(F.col("__best.__d") <= _covered_km(F.col("__plat"), level)).select(
            "__pt", F.col("__best.__st").alias("__st"), F.col("__best.__d").alias("__d")
        ).checkpoint()
        settled.append(found)
        remaining = remaining.join(found.select("__pt"), on="__pt", how="left_anti").checkpoint()
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(
        F.col("__pt").alias(point_key), F.col("__st").alias(station_key), F.col("__d").alias("distance_km")
    )


def year_window(col: str, start: str, end: str) -> Column:
    """Filter for days start..end inclusive on a timestamp without time zone.

    Written as a half-open range of literals so the Parquet reader can skip
    row groups outside it.
    """
    stop = (datetime.date.fromisoformat(end) + datetime.timedelta(days=1)).isoformat()
    return (F.col(col) >= F.to_timestamp_ntz(F.lit(f"{start} 00:00:00"))) & (
        F.col(col) < F.to_timestamp_ntz(F.lit(f"{stop} 00:00:00"))
    )


def station_observations(
    pairs: DataFrame,
    observations: DataFrame,
    start: str = "2020-01-01",
    end: str = "2020-12-31",
    point_key: str = "code",
) -> DataFrame:
    """Observations of each point's matched station in the date range, tagged with the point.

    Every observation row is kept (revisions and repeats included); a station
    shared by two points is emitted for each. The matches are a small table
    and are broadcast after a size check, so observations are not shuffled.
    """
    obs = observations.filter(year_window("time", start, end))
    matches = sized_broadcast(pairs.select(F.col(point_key).alias("Origin"), "station"))
    joined = obs.join(matches, on="station", how="inner")
    measures = [F.col(m) for m in MEASURES if m in observations.columns]
    return joined.select(
        F.to_date("time").alias("date"), "Origin", "station", *measures, "fetched_at"
    )


def station_day_coverage(
    pairs: DataFrame,
    observations: DataFrame,
    start: str = "2020-01-01",
    end: str = "2020-12-31",
    point_key: str = "code",
) -> DataFrame:
    """Days in range with at least one observation for each point's station, and days without."""
    n_days = F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1
    days = (
        observations.filter(year_window("time", start, end))
        .select("station", F.to_date("time").alias("day"))
        .distinct()
        .groupBy("station")
        .agg(F.count("*").alias("days_with_data"))
    )
    out = pairs.select(point_key, "station").join(days, on="station", how="left")
    with_data = F.coalesce(F.col("days_with_data"), F.lit(0)).cast("long")
    return out.select(
        point_key, "station", with_data.alias("days_with_data"), (n_days.cast("long") - with_data).alias("days_missing")
    )


def latest_readings(
    observations: DataFrame,
    keys: Sequence[str] = ("station",),
    time_col: str = "time",
    order_col: str = "fetched_at",
) -> DataFrame:
    """One row per key and day: the whole row with the latest ``order_col``.

    A ``max_by`` aggregate combines partially inside each task, so a station
    (or day) with many revisions does not become one large group.
    """
    measures = [m for m in MEASURES if m in observations.columns]
    latest = observations.groupBy(*keys, F.to_date(time_col).alias("date")).agg(
        F.max_by(F.struct(*measures, order_col), F.col(order_col)).alias("__row")
    )
    return latest.select(*keys, "date", *[F.col(f"__row.{c}").alias(c) for c in measures + [order_col]])


def _as_date(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return c
    if dtype.startswith("timestamp"):
        return F.to_date(c)
    return F.coalesce(F.try_to_date(c.cast("string"), "yyyy-MM-dd"), F.try_to_date(c.cast("string")))


def harmonize_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map variant feed column names onto the canonical daily schema.

    Keeps date, Origin and the ten measures (narrowed to FLOAT), coalescing a
    canonical column with its aliases in the documented order. A feed without
    an Origin column names its airports in ``station``. Unknown
    columns are dropped (except those named in ``keep``); no rows are removed.
    """
    dtypes = dict(df.dtypes)
    out: list[Column] = []
    for name in ("date", "Origin") + MEASURES:
        sources = [c for c in (name,) + ALIASES.get(name, ()) if c in dtypes]
        if name == "Origin" and not sources and "station" in dtypes:
            sources = ["station"]
        if name == "date":
            parts = [_as_date(F.col(c), dtypes[c]) for c in sources]
        elif name == "Origin":
            parts = [F.col(c).cast("string") for c in sources]
        else:
            parts = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in sources]
        if not parts:
            value = F.lit(None)
        elif len(parts) == 1:
            value = parts[0]
        else:
            value = F.coalesce(*parts)
        dtype = "date" if name == "date" else "string" if name == "Origin" else "float"
        out.append(value.cast(dtype).alias(name))
    return df.select(*out, *[F.col(c) for c in keep])


def normalize_weather(feed: DataFrame, order_col: str = "fetched_at") -> DataFrame:
    """Canonical columns, one row per (Origin, date): the latest fetch wins."""
    if order_col not in feed.columns:
        raise ValueError(f"normalize_weather needs an ordering column; {order_col!r} is absent")
    canon = harmonize_columns(feed, keep=[order_col]).withColumnRenamed(order_col, "__order")
    canon = canon.filter(F.col("date").isNotNull() & F.col("Origin").isNotNull())
    latest = canon.groupBy("Origin", "date").agg(
        F.max_by(F.struct(*MEASURES), F.col("__order")).alias("__row")
    )
    return latest.select("date", "Origin", *[F.col(f"__row.{m}").alias(m) for m in MEASURES])


def join_weather(flights: DataFrame, daily: DataFrame, date_col: str = "FlightDate") -> DataFrame:
    """Left-join daily weather at the origin and, prefixed ``dest_``, at the destination.

    Both joins use the flight date; NULL keys match nothing, and the flight
    row count is unchanged because the dimension is unique on (Origin, date).
    """
    # One measured copy of the dimension serves both roles.
    dim = sized_broadcast(daily.select("date", "Origin", *MEASURES))
    origin_side = dim.select(F.col("date").alias("__w_date"), F.col("Origin").alias("__w_code"), *MEASURES)
    dest_side = dim.select(
        F.col("date").alias("__d_date"),
        F.col("Origin").alias("__d_code"),
        *[F.col(m).alias(DEST_PREFIX + m) for m in MEASURES],
    )
    base = flights.drop(*[c for c in WEATHER_COLUMNS if c in flights.columns])
    out = base.join(
        origin_side,
        (base[date_col] == origin_side["__w_date"]) & (base["Origin"] == origin_side["__w_code"]),
        "left",
    )
    out = out.join(
        dest_side,
        (out[date_col] == dest_side["__d_date"]) & (out["Dest"] == dest_side["__d_code"]),
        "left",
    )
    return out.select(*base.columns, *WEATHER_COLUMNS)


def fit_fill_values(
    df: DataFrame,
    cols: Sequence[str],
    by: str = "Month",
    scope: Sequence[str] = (),
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fill values of the two-round median fill: per (scope, by) group, then per scope.

    The second round is the median of each column after the first fill, so
    it is computed over the partly filled rows. With ``weight`` a row stands for
    that many equal ones. Both results are stored once, as small tables (groups x
    columns) that :func:`apply_fill_values` joins back.
    """
    times = F.col(weight) if weight else F.lit(1)
    cols = [c for c in cols if c in df.columns]
    scope = list(scope)
    ensure_checkpointing(df.sparkSession)
    first = df.groupBy(*scope, by).agg(*[F.percentile(c, 0.5, times).alias(f"__m1_{c}") for c in cols]).checkpoint()
    filled = _apply_round(df, first, cols, [*scope, by], "__m1_")
    second = filled.groupBy(*scope).agg(*[F.percentile(c, 0.5, times).alias(f"__m2_{c}") for c in cols]).checkpoint()
    return first, second


def _apply_round(df: DataFrame, values: DataFrame, cols: Sequence[str], keys: Sequence[str], prefix: str) -> DataFrame:
    dtypes = dict(df.dtypes)
    keys = list(keys)
    if keys:
        joined = df.join(sized_broadcast(values), on=keys, how="left")
    else:
        joined = df.withColumn("__one", F.lit(1)).join(F.broadcast(values.withColumn("__one", F.lit(1))), on="__one", how="left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"{prefix}{c}").cast(dtypes[c])).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def apply_fill_values(
    df: DataFrame,
    values: tuple[DataFrame, DataFrame],
    cols: Sequence[str],
    by: str = "Month",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fill gaps with the group medians, then with the second-round medians (see :func:`fit_fill_values`)."""
    cols = [c for c in cols if c in df.columns]
    first, second = values
    filled = _apply_round(df, first, cols, [*scope, by], "__m1_")
    return _apply_round(filled, second, cols, list(scope), "__m2_")


def fill_group_median(
    df: DataFrame,
    cols: Sequence[str],
    by: str = "Month",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fill gaps with the median of the ``by`` group, then with the median of the partly filled column.

    With ``scope`` (for example ``("Origin",)``) both rounds run within each
    scope value, so values never cross scopes and a scope without values
    stays NULL. Both rounds are exact, interpolating medians over rows.
    """
    return apply_fill_values(df, fit_fill_values(df, cols, by, scope), cols, by, scope)


def flight_weather_days(flights: DataFrame, daily: DataFrame, keys: Sequence[str], date_col: str = "FlightDate") -> DataFrame:
    """The weather that flights meet, once per day and airport with the number of flights ``n``.

    One pass counts both ends of every flight; ``at_dest`` tells them apart. A
    day without weather stays, with null measures.
    """
    ends = F.explode(F.array(*[F.struct(F.lit(dest).alias("at_dest"), F.col(code).alias("code")) for dest, code in ((False, "Origin"), (True, "Dest"))]))
    counts = flights.select(*keys, F.col(date_col).alias("date"), ends.alias("end")).groupBy(*keys, "date", "end").agg(F.count("*").alias("n"))
    days = counts.select(*keys, "date", "end.at_dest", "end.code", "n")
    readings = daily.select("date", F.col("Origin").alias("code"), *MEASURES)
    return days.join(readings, on=["date", "code"], how="left").select(*keys, "at_dest", "n", *MEASURES)


def fit_weather_fill(
    flights: DataFrame, daily: DataFrame, by: str = "Month", scope: Sequence[str] = (), date_col: str = "FlightDate"
) -> tuple[DataFrame, DataFrame]:
    """Fill values for all merged weather columns, equal to :func:`fit_fill_values` over the joined flights."""
    ensure_checkpointing(flights.sparkSession)
    days = flight_weather_days(flights, daily, [*scope, by], date_col).checkpoint()
    rounds = []
    for values, prefix, keys in zip(fit_fill_values(days, MEASURES, by, [*scope, "at_dest"], "n"), ("__m1_", "__m2_"), ([*scope, by], [*scope])):
        # Each end has a row of its own; its values become columns beside the other end's.
        sides = [
            F.max(F.when(F.col("at_dest") == dest, F.col(prefix + m))).alias(f"{prefix}{DEST_PREFIX if dest else ''}{m}")
            for dest in (False, True)
            for m in MEASURES
        ]
        rounds.append(values.groupBy(*keys).agg(*sides))
    return rounds[0], rounds[1]


def merge_weather(
    flights: DataFrame,
    daily: DataFrame,
    scope: Sequence[str] = (),
    date_col: str = "FlightDate",
) -> DataFrame:
    """Weather at both ends of every flight, gaps filled by month then overall (within ``scope``)."""
    if scope:
        flights = flights.filter(F.col(scope[0]).isNotNull())
    ensure_checkpointing(flights.sparkSession)
    daily = daily.checkpoint()
    values = fit_weather_fill(flights, daily, "Month", scope, date_col)
    return apply_fill_values(join_weather(flights, daily, date_col), values, WEATHER_COLUMNS, "Month", scope)


def prefix_columns(daily: DataFrame, prefix: str = DEST_PREFIX, keys=("date", "Origin")) -> DataFrame:
    """Re-key the daily table for a second role: measures get ``prefix``, keys keep their names."""
    return daily.withColumnsRenamed({c: prefix + c for c in daily.columns if c not in keys})


def dedup_keep_last(df: DataFrame, keys, order_by: str) -> DataFrame:
    """One whole row per key: the one with the greatest ``order_by`` (a partial-aggregating ``max_by``)."""
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_by)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)
