"""Cleaning raw flight records into the labelled flight table.

The row rules run in a fixed order, which matters for the audit counts:

1. drop rows missing FlightDate, Origin, Dest or ArrDelayMinutes;
2. coerce the seven delay measures to FLOAT (unparsable or missing -> 0) and
   the calendar parts Quarter, DayOfMonth to TINYINT (missing -> 0);
3. drop cancelled or diverted flights (a missing flag reads as 0);
4. drop rows whose FlightDate is not a valid ``yyyy-MM-dd`` date;
5. derive Month, DayOfWeek (Monday 1 .. Sunday 7), DepHour and the Delayed label;
6. encode the airline as its rank among the distinct carrier texts kept.

Because step 1 runs before coercion, a junk arrival delay such as ``err``
survives as 0 (on time); that is the documented behaviour of the job.

All rules are column expressions over one scan, so Spark runs steps 1-5 as a
single narrow stage with the null checks pushed into the Parquet reader. Only
the airline dictionary needs an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import (
    MISSING_TOKENS,
    calendar_features,
    hhmm_hour,
    is_missing,
    late_label,
    parse_iso_date,
    to_measure,
    to_small_int,
)
from tarmac.operators.joins import sized_broadcast
from tarmac.operators.ranking import ordered_scan

REQUIRED = ("FlightDate", "Origin", "Dest", "ArrDelayMinutes")
MEASURES = (
    "DepDelayMinutes",
    "ArrDelayMinutes",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)
CALENDAR_PARTS = ("Quarter", "DayOfMonth")
FLAGS = ("Cancelled", "Diverted")
# Columns removed from the cleaned table: leaky outcome fields and unused identifiers.
DROPPED = (
    "Cancelled",
    "Diverted",
    "CancellationCode",
    "DepartureDelayGroups",
    "ArrivalDelayGroups",
    "Tail_Number",
    "Flight_Number_Operating_Airline",
    "OriginCityName",
    "DestCityName",
    "CRSDepTime",
    "CRSArrTime",
    "DepTime",
    "ArrTime",
)
AIRLINE = "IATA_Code_Operating_Airline"
LABEL = "Delayed"
DELAY_THRESHOLD = 15.0

# Stage names used by the audit and the quarantine table.
STAGE_INCOMPLETE = "incomplete"
STAGE_CANCELLED = "cancelled_diverted"
STAGE_BAD_DATE = "bad_date"
STAGE_KEPT = "kept"


def missing_required(df: DataFrame, required=REQUIRED, tokens=MISSING_TOKENS) -> Column:
    """True when any required column is missing (null or a missing-value token)."""
    cond = F.lit(False)
    for c in required:
        cond = cond | is_missing(F.col(c).cast("string"), tokens)
    return cond


def missing_list(required=REQUIRED, tokens=MISSING_TOKENS) -> Column:
    """Comma-separated names of the required columns that are missing, in column order."""
    parts = [F.when(is_missing(F.col(c).cast("string"), tokens), F.lit(c)) for c in required]
    return F.concat_ws(",", *parts)


def flagged(df: DataFrame, flags=FLAGS) -> Column:
    """True when a cancelled/diverted flag is non-zero; missing or NaN flags read as 0.

    Does nothing (always False) unless every flag column exists.
    """
    if not all(f in df.columns for f in flags):
        return F.lit(False)
    cond = F.lit(False)
    for f in flags:
        value = F.nanvl(F.col(f).try_cast("double"), F.lit(0.0))
        cond = cond | (F.coalesce(value, F.lit(0.0)) != 0)
    return cond


def cleaning_stage(df: DataFrame) -> Column:
    """The first cleaning step that removes a raw row, or ``kept``."""
    return (
        F.when(missing_required(df), F.lit(STAGE_INCOMPLETE))
        .when(flagged(df), F.lit(STAGE_CANCELLED))
        .when(parse_iso_date("FlightDate").isNull(), F.lit(STAGE_BAD_DATE))
        .otherwise(F.lit(STAGE_KEPT))
    )


def clean_rows(
    raw: DataFrame,
    threshold: float = DELAY_THRESHOLD,
    inclusive: bool = False,
) -> DataFrame:
    """Apply the row rules (steps 1-5); the airline stays as its raw text.

    Columns that are absent are skipped, unknown columns pass through, and
    the dropped columns are removed. Output order follows the input, with
    DepHour and Delayed appended.
    """
    dtypes = dict(raw.dtypes)
    kept = raw.filter(~missing_required(raw)).filter(~flagged(raw))
    flight_date = parse_iso_date("FlightDate")
    kept = kept.withColumn("FlightDate", flight_date).filter(F.col("FlightDate").isNotNull())

    derived: dict[str, Column] = {}
    for m in MEASURES:
        if m in dtypes:
            derived[m] = to_measure(m, dtypes[m])
    for c in CALENDAR_PARTS:
        if c in dtypes:
            derived[c] = to_small_int(c)
    derived.update(calendar_features("FlightDate"))

    out: list[Column] = []
    for c in raw.columns:
        if c in DROPPED:
            continue
        if c in derived:
            out.append(derived.pop(c).alias(c))
        else:
            out.append(F.col(c))
        if c == "FlightDate":
            for extra in ("Month", "DayOfWeek"):
                if extra not in dtypes:
                    out.append(derived.pop(extra).alias(extra))
    if "CRSDepTime" in dtypes:
        out.append(hhmm_hour("CRSDepTime").alias("DepHour"))
    arr = to_measure("ArrDelayMinutes", dtypes["ArrDelayMinutes"])
    out.append(late_label(arr, threshold, inclusive).alias(LABEL))
    return kept.select(*out)


def code_dictionary(df: DataFrame, col: str, value_name: str = "value") -> DataFrame:
    """Ordinal dictionary of a text column: one row per distinct non-null value.

    ``code`` is the 0-based position in ascending code-point order (case and
    spaces count) and ``n`` the rows holding the value. The distinct values
    are counted in parallel and ranked over range partitions.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias(value_name)).agg(F.count("*").alias("n"))
    ranked = ordered_scan(counts.withColumn("one", F.lit(1).cast("long")), [], value_name, ["one"], descending=False)
    return ranked.select(value_name, (F.col("cum_one") - 1).cast("int").alias("code"), "n")


def apply_dictionary(
    df: DataFrame,
    col: str,
    dictionary: DataFrame,
    null_code: int = -1,
    value_name: str = "value",
) -> DataFrame:
    """Replace a text column by its dictionary code; NULL and unseen text get ``null_code``."""
    side = sized_broadcast(dictionary.select(F.col(value_name).alias("__dict_value"), F.col("code").alias("__dict_code")))
    joined = df.join(side, df[col] == side["__dict_value"], "left")
    cols = [
        F.coalesce(F.col("__dict_code"), F.lit(null_code)).cast("int").alias(col) if c == col else F.col(c)
        for c in df.columns
    ]
    return joined.select(*cols)


def airline_dictionary(clean: DataFrame) -> DataFrame:
    """Carrier text to code, with row counts, over cleaned rows (carrier, code, n)."""
    return code_dictionary(clean, AIRLINE, value_name="carrier")


def encode_airline(clean: DataFrame, dictionary: DataFrame | None = None, null_code: int = 0) -> DataFrame:
    """Step 6: the airline becomes its dictionary code; a NULL airline gets ``null_code``."""
    if AIRLINE not in clean.columns:
        return clean
    if dictionary is None:
        dictionary = airline_dictionary(clean)
    return apply_dictionary(clean, AIRLINE, dictionary, null_code=null_code, value_name="carrier")


def clean_flights(raw: DataFrame, threshold: float = DELAY_THRESHOLD, inclusive: bool = False) -> DataFrame:
    """Raw records to the labelled table with the airline encoded (steps 1-6)."""
    return encode_airline(clean_rows(raw, threshold, inclusive))


def cleaning_audit(raw: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Rows read, dropped at each step, kept, and the late share of kept rows, in one aggregate."""
    stage = cleaning_stage(raw)
    dtypes = dict(raw.dtypes)
    label = late_label(to_measure("ArrDelayMinutes", dtypes["ArrDelayMinutes"]), threshold)
    staged = raw.select(stage.alias("stage"), label.alias("label"))
    kept = F.col("stage") == STAGE_KEPT
    return staged.agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("stage") == STAGE_INCOMPLETE).alias("dropped_incomplete"),
        F.count_if(F.col("stage") == STAGE_CANCELLED).alias("dropped_cancelled_diverted"),
        F.count_if(F.col("stage") == STAGE_BAD_DATE).alias("dropped_bad_date"),
        F.count_if(kept).alias("rows_kept"),
        F.avg(F.when(kept, F.col("label").cast("double"))).alias("late_rate"),
    )


def incomplete_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that lack a required field, all columns kept, plus ``missing`` naming the gaps."""
    return raw.filter(missing_required(raw)).withColumn("missing", missing_list())


def unparsable_values(raw: DataFrame, col: str = "ArrDelayMinutes") -> DataFrame:
    """Distinct texts of ``col`` that pass the missing filter but are not decimal numbers."""
    from tarmac.functions.parsing import DECIMAL_PATTERN

    survivors = raw.filter(~missing_required(raw))
    text = F.col(col).cast("string")
    return (
        survivors.filter(~text.rlike(DECIMAL_PATTERN))
        .groupBy(text.alias("value"))
        .agg(F.count("*").alias("n"))
    )


def duplicate_rows(raw: DataFrame, shown: list[str]) -> DataFrame:
    """Rows that occur two or more times (NULLs equal), with ``copies``; shows ``shown`` columns.

    Repeats collapse in each task; of the other columns only 128 bits of hash
    per row are shuffled. Nested columns are compared as they are.
    """
    nested = [name for name, kind in raw.dtypes if kind.startswith(("array", "struct", "map")) and name not in shown]
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    flat = [c for name in raw.columns if name not in nested for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    hashes = [F.xxhash64(F.lit(seed), *flat).alias(f"__hash_{seed}") for seed in (1, 2)]
    counted = raw.groupBy(*shown, *nested, *hashes).agg(F.count("*").alias("copies")).filter(F.col("copies") >= 2)
    return counted.select(*shown, "copies")


# ---------------------------------------------------------------- single steps
# The steps of ``clean_rows`` as separate operators, for tables with other
# column sets. Each skips columns that are absent.


def drop_missing(df: DataFrame, cols=REQUIRED, tokens=MISSING_TOKENS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or a missing-value token."""
    present = [c for c in cols if c in df.columns]
    return df.filter(~missing_required(df, present, tokens))


def coerce_measures(df: DataFrame, cols=MEASURES, fill: float = 0.0) -> DataFrame:
    """Cast measure columns to FLOAT; unparsable, NaN and missing values become ``fill``."""
    dtypes = dict(df.dtypes)
    return df.withColumns({c: to_measure(c, dtypes[c], fill) for c in cols if c in dtypes})


def coerce_small_ints(df: DataFrame, cols=CALENDAR_PARTS + FLAGS, fill: int = 0) -> DataFrame:
    """Cast calendar parts and flags to TINYINT, with missing as ``fill``."""
    return df.withColumns({c: to_small_int(c, fill) for c in cols if c in df.columns})


def drop_flagged(df: DataFrame, flags=FLAGS) -> DataFrame:
    """Keep rows whose flags are all 0 (missing reads as 0); a no-op unless every flag exists."""
    return df.filter(~flagged(df, flags))


def drop_columns(df: DataFrame, cols=DROPPED) -> DataFrame:
    """Remove the listed columns where present."""
    return df.drop(*[c for c in cols if c in df.columns])
