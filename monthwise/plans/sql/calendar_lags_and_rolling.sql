WITH series_months AS {monthly_last_value}
SELECT * FROM {series_history}
