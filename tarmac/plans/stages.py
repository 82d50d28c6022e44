"""All stages from raw flight files to group reports, each reading what earlier ones published."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators import weather as weather_steps
from tarmac.plans import experiments, flights, weather
from tarmac.session import read_table
from tarmac.sources.files import write_parquet


def run_all_stages(
    spark: SparkSession, flight_files: list[str], flight_schema: StructType, data_dir: str, out: str, start: str = "clean"
) -> DataFrame:
    """Clean, match weather, merge, and run the four experiments, publishing every stage below ``out``.

    ``flight_files`` are headed CSV files; ``data_dir`` holds the airports,
    stations and observations, which only the weather stage reads. With
    ``start`` the stages before it are not run again: their published tables
    are used as they are. Returns one row per stage with its rows in and out.
    """
    cleaned, merged = f"{out}/clean/flights", f"{out}/merge/merged"
    count = lambda path: spark.read.parquet(path).count()

    def clean() -> tuple[int, int]:
        flights.clean_csv_flights(spark, flight_files, flight_schema, f"{out}/clean")
        audit = spark.read.parquet(f"{out}/clean/audit").first()
        return audit["rows_read"], audit["rows_kept"]

    def match_weather() -> tuple[int, int]:
        weather.build_airport_weather(spark, data_dir, f"{out}/weather")
        return read_table(spark, data_dir, "weather_observations").count(), count(f"{out}/weather/feed")

    def merge() -> tuple[int, int]:
        daily = weather_steps.normalize_weather(spark.read.parquet(f"{out}/weather/feed"))
        write_parquet(weather_steps.merge_weather(spark.read.parquet(cleaned), daily), merged)
        return count(cleaned), count(merged)

    def experiment(job: Callable, name: str, table: str) -> Callable[[], tuple[int, int]]:
        def run() -> tuple[int, int]:
            source = experiments.PublishedTables(flights=table, carriers=f"{out}/clean/airline_dictionary")
            # The report is kept too; every model scores the same test rows.
            write_parquet(job(spark, source, f"{out}/{name}"), f"{out}/{name}/report")
            tested = spark.read.parquet(f"{out}/{name}/scores").groupBy("model").count().agg(F.max("count")).first()[0]
            return count(table), tested or 0

        return run

    stages = {
        "clean": clean,
        "weather": match_weather,
        "merge": merge,
        "baseline": experiment(experiments.baseline_experiment, "baseline", cleaned),
        "weather_models": experiment(experiments.weather_experiment, "weather_models", merged),
        "time_split": experiment(experiments.time_split_experiment, "time_split", merged),
        "per_group": experiment(experiments.per_group_experiment, "per_group", merged),
    }
    names = list(stages)
    for step, name in enumerate(names, 1):
        if step > names.index(start):
            row = (step, name, *stages[name]())
            write_parquet(spark.createDataFrame([row], "step int, stage string, rows_in long, rows_out long"), f"{out}/{name}/rows")
    return spark.read.parquet(*[f"{out}/{name}/rows" for name in names])
