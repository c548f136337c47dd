"""Registry of jobs, keyed by name."""

from monthwise.plans import (
    correlations,
    data_folders,
    deliveries,
    forecasts,
    ingestion,
    inputs,
    monthly_run,
    outlook,
    pooled_models,
    price_bars,
    reports,
    scoring,
    screening,
    series,
    stage_exports,
    studies,
    training_data,
    tuning,
)
from monthwise.streaming import accuracy, indicators, prices, responses

JOBS = {
    job.__name__: job
    for job in (
        inputs.input_table_profile,
        ingestion.ingest_market_prices,
        ingestion.ingest_statistical_json,
        ingestion.ingest_agency_series,
        ingestion.ingest_all_sources,
        ingestion.stat_response_check,
        ingestion.detect_monthly_frequency,
        series.monthly_last_value,
        series.fill_gaps,
        series.clip_outliers,
        series.calendar_lags_and_rolling,
        series.inflation_rate_real_interest,
        series.naive_baseline_metrics,
        series.series_history_check,
        series.duplicate_month_check,
        training_data.merge_indicators_inner,
        training_data.merge_indicators_outer,
        training_data.merge_forward_filled,
        training_data.panel_null_profile,
        training_data.equity_features,
        training_data.fx_features,
        training_data.equity_training_set,
        training_data.fx_training_set,
        training_data.contiguous_folds,
        training_data.expanding_folds,
        training_data.standardize_features,
        deliveries.upsert_monthly_values,
        deliveries.upsert_feature_table,
        data_folders.scan_series_folder,
        data_folders.choose_series_files,
        data_folders.import_series_files,
        data_folders.folder_transform_inner,
        data_folders.folder_transform_outer,
        price_bars.clean_price_bars,
        price_bars.bar_window_features,
        price_bars.bar_time_split,
        price_bars.daily_oil_in_local_currency,
        price_bars.approx_close_summary,
        price_bars.approx_clip_bars,
        correlations.indicator_correlations,
        correlations.peer_market_correlations,
        correlations.approx_top_correlated_markets,
        forecasts.equity_lasso_forecast,
        forecasts.fx_lasso_forecast,
        forecasts.fx_past_only_forecast,
        forecasts.equity_stacked_forecast,
        forecasts.fx_stacked_forecast,
        forecasts.holdout_model_comparison,
        forecasts.least_squares_forecast,
        forecasts.ridge_forecast,
        forecasts.random_forest_forecast,
        forecasts.lasso_fixed_penalty,
        forecasts.linear_svr_weights,
        forecasts.stack_out_of_fold,
        forecasts.walk_forward_backtest,
        tuning.lasso_cv_curve,
        tuning.svr_grid_search,
        tuning.forest_grid_search,
        pooled_models.pooled_lasso_weights,
        pooled_models.pooled_svr_weights,
        pooled_models.boosted_trees_forecast,
        outlook.next_month_forecast,
        outlook.arimax_forecast,
        outlook.lstm_forecast,
        outlook.four_model_outlook_run,
        scoring.score_saved_models,
        scoring.evaluate_saved_models,
        studies.select_features_lasso,
        studies.staged_model_study,
        studies.inflation_model_study,
        screening.screen_targets,
        screening.screen_folder_targets,
        monthly_run.equity_monthly_run,
        monthly_run.fx_monthly_run,
        monthly_run.resume_stopped_run,
        reports.read_forecast_files,
        reports.report_overview,
        reports.report_market_analysis,
        reports.report_headline_cards,
        reports.report_summary_cards,
        reports.report_comparative,
        reports.report_comparison_table,
        reports.report_actual_summary,
        reports.report_error_series,
        reports.best_model_per_market,
        reports.export_model_comparison,
        reports.export_predictions_wide,
        stage_exports.export_stage_tables,
        prices.stream_month_end_close,
        prices.stream_daily_last_close,
        prices.stream_latest_change,
        indicators.stream_complete_months,
        indicators.stream_feature_refresh,
        responses.stream_statistical_series,
        accuracy.stream_forecast_accuracy,
    )
}
