"""Run one job over a folder of input tables and write its result as Parquet.

    python -m tarmac JOB DATA_DIR --out PATH [--master local[8]] [--show N]

``--list`` prints the job names. Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse

from tarmac.plans import evaluation, experiments, features, flights, links, weather
from tarmac.session import build_session
from tarmac.streaming import jobs as streams

JOBS = {
    f.__name__: f
    for f in (
        flights.clean_flights, flights.cleaning_audit, flights.incomplete_flights, flights.unparsable_delay_values,
        flights.delay_label, flights.airline_code_dictionary, flights.flight_duplicates, flights.flight_sample_1pct,
        flights.delay_rate_overall, flights.delay_rate_by_month, flights.delay_rate_by_weekday,
        flights.delay_rate_top_origins, flights.top_origins, flights.top_destinations, flights.top_airlines,
        flights.distinct_origins, flights.delay_correlation, flights.delay_pair_sample, flights.keep_top_origins,
        flights.stratified_split, flights.time_split, flights.split_summary, flights.delay_rate_by_hour,
        flights.delay_rate_by_route, flights.delay_rate_by_airline_month, flights.delay_rate_by_distance_group, flights.delay_cause_totals,
        flights.delay_quantiles_by_origin,
        weather.nearest_station, weather.station_data_gaps, weather.build_airport_weather,
        weather.latest_station_readings, weather.weather_null_profile, weather.normalize_weather,
        weather.merge_weather, weather.merge_weather_by_origin, weather.weather_column_coverage,
        weather.flights_missing_weather, weather.monthly_weather_medians_approx,
        features.airport_code_dictionary, features.route_frequency, features.origin_day_volume,
        features.target_encode_origin_month, features.target_encode_route, features.median_impute,
        features.standard_scale, features.balanced_class_weights,
        evaluation.confusion_matrix, evaluation.classification_metrics, evaluation.roc_curve, evaluation.roc_auc,
        evaluation.pr_curve, evaluation.average_precision, evaluation.best_f1_threshold,
        evaluation.threshold_for_recall, evaluation.metrics_at_thresholds, evaluation.per_origin_metrics,
        evaluation.per_airline_metrics, evaluation.compare_models, evaluation.roc_auc_binned,
        evaluation.calibrated_group_thresholds,
        evaluation.roc_curve_sklearn_points, evaluation.score_calibration, evaluation.score_drift_by_month,
        evaluation.model_auc_difference, links.missed_connections, links.flight_history_features,
        flights.aircraft_previous_delay, weather.origin_weather_effect, weather.airport_day_status, weather.station_fallback_weather,
        experiments.weather_feature_table, experiments.fit_logistic, experiments.fit_random_forest,
        experiments.fit_boosted_trees, experiments.feature_importance, experiments.score_flights,
        experiments.save_and_reload_model, experiments.baseline_experiment, experiments.weather_experiment,
        experiments.time_split_experiment, experiments.per_group_experiment,
        experiments.airline_models_experiment, experiments.flight_delay_drivers,
        streams.stream_clean_flights, streams.stream_daily_delay_rate, streams.stream_weather_upsert,
        streams.stream_score_flights, streams.upsert_cleaned_flights,
    )
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding flight_records.parquet and the other tables")
    parser.add_argument("--out", help="write the result as Parquet to this path (replaced)")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
