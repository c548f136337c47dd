-- The rows of all three kinds of source.
SELECT * FROM {ingest_market_prices}
UNION ALL SELECT * FROM {ingest_statistical_json}
UNION ALL SELECT * EXCLUDE (resampled) FROM {ingest_agency_series}
