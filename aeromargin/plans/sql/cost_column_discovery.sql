-- Each cost file's columns per bucket: the preferred ones, else those that contain a fragment.
WITH rules(feed, cost_bucket, preferred, fragments) AS (
    VALUES
        ('costs', 'labor',
            'PILOT_FLY_OPS|OTH_FLT_FLY_OPS|BENEFITS_FLY_OPS'
                || '|PILOTFLYOPS|OTHFLTFLYOPS|BENEFITSFLYOPS',
            'PILOT|OTHFLT|OTH_FLT|OTHERFLT|OTHER_FLT|BENEFIT|PERSONNEL|WAGE|PAYROLL|SALAR'),
        ('costs', 'maintenance',
            'TOT_DIR_MAINT|TOTDIRMAINT',
            'MAINT|REPAIR|OVERHAUL|AIRWORTH|MATERIALS'),
        ('costs', 'station_other',
            'TOT_AIR_OP_EXPENSES|TOTAIROPEXPENSES',
            'TOTAIROPEXPENSES|STATION|GROUND|HANDLING|TRAFFIC')
),
chosen AS (
    SELECT
        file_id, cost_bucket, column_no, clean_name,
        regexp_full_match(clean_name, preferred) AS is_preferred
    FROM (
        SELECT file_id, feed, clean_name, min(column_no) AS column_no
        FROM extract_headers GROUP BY ALL
    )
    JOIN rules USING (feed)
    WHERE is_preferred OR regexp_matches(clean_name, fragments)
    QUALIFY is_preferred = bool_or(is_preferred) OVER (PARTITION BY file_id, cost_bucket)
)
SELECT
    file_id, cost_bucket, coalesce(column_no, 0) AS column_no, clean_name,
    CASE is_preferred WHEN true THEN 'preferred' WHEN false THEN 'pattern' ELSE 'missing' END
        AS found_by
FROM extract_files
JOIN rules USING (feed)
LEFT JOIN chosen USING (file_id, cost_bucket)
