-- Every file with its series and whether it is used.
SELECT *,
       CASE WHEN NOT ends_with(file_name, '.csv') OR starts_with(file_name, 'transformed_data') THEN 'skipped'
            WHEN file_name IN ('cpi.csv', 'policy_rate.csv') AND EXISTS (
                FROM series_files other
                WHERE other.market_id = f.market_id AND other.file_name = replace(f.file_name, '.csv', '_new.csv')
            ) THEN 'replaced' ELSE 'used' END AS decision,
       CASE WHEN file_name IN ('cpi_new.csv', 'policy_rate_new.csv') THEN left(file_name, -8)
            ELSE left(file_name, -4) END AS series_name
FROM series_files f
