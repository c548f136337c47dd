SELECT * FROM {calendar_lags_and_rolling}
