-- All, failed and late traffic rows per UTC day of arrival and carrier.
SELECT *, 10 * failed_rows > row_count OR 10 * late_rows > row_count AS alert
FROM (
    SELECT
        arrival_day, coalesce(t.carrier, '') AS carrier, count(*) AS row_count,
        count(*) FILTER (reasons <> '') AS failed_rows,
        count(*) FILTER (arrival_day - month_end > 90) AS late_rows
    FROM (
        SELECT
            *, make_timestamp(epoch_us(received_at))::DATE AS arrival_day,
            CASE WHEN valid_period THEN last_day(make_date(year, month, 1)) END AS month_end
        FROM traffic_faults
    ) t
    GROUP BY ALL
)
