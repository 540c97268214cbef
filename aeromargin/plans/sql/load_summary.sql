-- The size and time span of each fact per carrier.
SELECT
    fact_name, carrier, count(*) AS row_count, count(DISTINCT month) AS months,
    min(month) AS first_month, max(month) AS last_month,
    array_to_string(list_sort(list(DISTINCT left(month, 4))), ',') AS years
FROM (
    SELECT 'segments' AS fact_name, carrier, month FROM all_carrier_segments
    UNION ALL SELECT 'financials', carrier, month FROM all_carrier_financials
    UNION ALL SELECT 'fares', carrier, month FROM all_carrier_fares
    UNION ALL SELECT 'economics', carrier, month FROM all_carrier_economics
)
GROUP BY fact_name, carrier
