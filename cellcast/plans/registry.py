"""Jobs paired with the DuckDB statements that state their results."""

from cellcast.plans import cleaning, spacetime

ORACLES = {
    "binary_flags": (cleaning.binary_flags, cleaning.BINARY_FLAGS_SQL),
    "category_clean": (cleaning.category_clean, cleaning.CATEGORY_CLEAN_SQL),
    "label_encode": (cleaning.label_encode, cleaning.LABEL_ENCODE_SQL),
    "interaction_encode": (cleaning.interaction_encode, cleaning.INTERACTION_ENCODE_SQL),
    "category_vocab_drift": (cleaning.category_vocab_drift, cleaning.CATEGORY_VOCAB_DRIFT_SQL),
    "stack_splits": (cleaning.stack_splits_job, cleaning.STACK_SPLITS_SQL),
    "geohash_decode": (spacetime.geohash_decode, spacetime.GEOHASH_DECODE_SQL),
    "geohash_precision": (spacetime.geohash_precision, spacetime.GEOHASH_PRECISION_SQL),
    "clock_parse": (spacetime.clock_parse, spacetime.CLOCK_PARSE_SQL),
    "day_of_week": (spacetime.day_of_week, spacetime.DAY_OF_WEEK_SQL),
    "cyclical_encode": (spacetime.cyclical_encode, spacetime.CYCLICAL_ENCODE_SQL),
    "cyclical_day_period": (spacetime.cyclical_day_period, spacetime.CYCLICAL_DAY_PERIOD_SQL),
    "time_bin": (spacetime.time_bin, spacetime.TIME_BIN_SQL),
    "spatial_extent": (spacetime.spatial_extent, spacetime.SPATIAL_EXTENT_SQL),
}

from cellcast.plans import profiles

ORACLES.update({
    "cell_daily_demand": (profiles.cell_daily_demand, profiles.CELL_DAILY_DEMAND_SQL),
    "weekday_hour_profile": (profiles.weekday_hour_profile, profiles.WEEKDAY_HOUR_PROFILE_SQL),
    "demand_by_time_bin": (profiles.demand_by_time_bin, profiles.DEMAND_BY_TIME_BIN_SQL),
    "road_weather_demand": (profiles.road_weather_demand, profiles.ROAD_WEATHER_DEMAND_SQL),
    "cell_target_stats": (profiles.cell_target_stats, profiles.CELL_TARGET_STATS_SQL),
    "global_target_stats": (profiles.global_target_stats, profiles.GLOBAL_TARGET_STATS_SQL),
    "cell_hour_profile": (profiles.cell_hour_profile, profiles.CELL_HOUR_PROFILE_SQL),
    "cell_hour_peak": (profiles.cell_hour_peak, profiles.CELL_HOUR_PEAK_SQL),
    "unseen_test_cells": (profiles.unseen_test_cells, profiles.UNSEEN_TEST_CELLS_SQL),
    "target_encode": (profiles.target_encode, profiles.TARGET_ENCODE_SQL),
    "target_encode_composite": (profiles.target_encode_composite, profiles.TARGET_ENCODE_COMPOSITE_SQL),
    "oof_target_encode": (profiles.oof_target_encode, profiles.OOF_TARGET_ENCODE_SQL),
    "oof_category_encode": (profiles.oof_category_encode, profiles.OOF_CATEGORY_ENCODE_SQL),
})

from cellcast.plans import baselines

ORACLES.update({
    "kfold_assign": (baselines.kfold_assign, baselines.KFOLD_ASSIGN_SQL),
    "r2_by_fold": (baselines.r2_by_fold, baselines.R2_BY_FOLD_SQL),
    "r2_overall": (baselines.r2_overall, baselines.R2_OVERALL_SQL),
    "scaled_score": (baselines.scaled_score, baselines.SCALED_SCORE_SQL),
    "fold_average": (baselines.fold_average, baselines.FOLD_AVERAGE_SQL),
    "weighted_blend": (baselines.weighted_blend, baselines.WEIGHTED_BLEND_SQL),
    "cell_hour_baseline_forecast": (baselines.cell_hour_baseline_forecast, baselines.CELL_HOUR_BASELINE_FORECAST_SQL),
    "cell_hour_forecast_interval": (baselines.cell_hour_forecast_interval, baselines.CELL_HOUR_FORECAST_INTERVAL_SQL),
    "forecast_error_by_cell": (baselines.forecast_error_by_cell, baselines.FORECAST_ERROR_BY_CELL_SQL),
})

ORACLES.update({
})

from cellcast.plans import observations, submissions

ORACLES.update({
    "observation_validate": (observations.observation_validate, observations.OBSERVATION_VALIDATE_SQL),
    "observation_dedupe": (observations.observation_dedupe, observations.OBSERVATION_DEDUPE_SQL),
    "observation_upsert": (observations.observation_upsert, observations.OBSERVATION_UPSERT_SQL),
    "clip_predictions": (submissions.clip_predictions, submissions.CLIP_PREDICTIONS_SQL),
    "align_to_template": (submissions.align_to_template, submissions.ALIGN_TO_TEMPLATE_SQL),
    "submission_qa": (submissions.submission_qa, submissions.SUBMISSION_QA_SQL),
    "prediction_export": (submissions.prediction_export, submissions.PREDICTION_EXPORT_SQL),
})

from cellcast.streaming import jobs as stream_jobs

ORACLES.update({
    "feed_ingest_stream": (stream_jobs.feed_ingest_stream, stream_jobs.FEED_INGEST_STREAM_SQL),
    "stream_cell_hour_profile": (stream_jobs.stream_cell_hour_profile, stream_jobs.STREAM_CELL_HOUR_PROFILE_SQL),
    "stream_hourly_cell_demand": (stream_jobs.stream_hourly_cell_demand, stream_jobs.STREAM_HOURLY_CELL_DEMAND_SQL),
    "stream_late_rows": (stream_jobs.stream_late_rows, stream_jobs.STREAM_LATE_ROWS_SQL),
    "stream_baseline_scoring": (stream_jobs.stream_baseline_scoring, stream_jobs.STREAM_BASELINE_SCORING_SQL),
    "incremental_cell_stats": (stream_jobs.incremental_cell_stats, stream_jobs.INCREMENTAL_CELL_STATS_SQL),
})

ORACLES.update({
    "numeric_coerce": (cleaning.numeric_coerce, cleaning.NUMERIC_COERCE_SQL),
    "median_impute": (cleaning.median_impute, cleaning.MEDIAN_IMPUTE_SQL),
    "column_profile": (cleaning.column_profile, cleaning.COLUMN_PROFILE_SQL),
    "unstack_splits": (cleaning.unstack_splits_job, cleaning.UNSTACK_SPLITS_SQL),
    "raw_observation_read": (cleaning.raw_observation_read, cleaning.RAW_OBSERVATION_READ_SQL),
})

from cellcast.plans import drift

ORACLES.update({"input_drift": (drift.input_drift, drift.INPUT_DRIFT_SQL)})

from cellcast.plans import zones

ORACLES.update({
    "congestion_zones": (zones.congestion_zones, zones.CONGESTION_ZONES_SQL),
})
