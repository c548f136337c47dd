-- One row per column of a relation named profiled.
SELECT column_name, counts[1] AS n_rows, counts[2] AS n_null, counts[3] AS n_not_finite
FROM (
    UNPIVOT (
        SELECT [
            count(*),
            count(*) - count(COLUMNS(*)),
            count(CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR ILIKE '%n%' THEN 1 END)
        ] AS "\0"
        FROM profiled
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts
)
