-- One carrier's economics in one month, from the delivered files alone.
WITH flown AS (
    SELECT
        month, left(s.origin, 3) AS origin, left(s.dest, 3) AS dest,
        sum(pax) AS pax, sum(rpms) AS rpms
    FROM delivered_segments s
    WHERE carrier = 'WN' AND month BETWEEN '2023-07' AND '2023-09'
    GROUP BY ALL
),
yields AS (
    SELECT
        month, origin, dest,
        CASE WHEN rpms > 0 THEN
            revenue * if(sum(pax) OVER market > 0, pax / sum(pax) OVER market, 1 / 3) / rpms
        END AS yield_est
    FROM flown
    JOIN csv_ticket_load USING (origin, dest)
    WHERE carrier = 'WN' AND year = 2023 AND quarter = 3
    WINDOW market AS (PARTITION BY origin, dest)
),
shares AS (
    SELECT
        *,
        block_hours * CASE fleet_type WHEN 'B737-800' THEN 880 WHEN 'B737-8' THEN 890 ELSE 800 END
            AS burn,
        if(sum(burn) OVER () > 0, burn / sum(burn) OVER (), 0) AS of_burn,
        if(sum(block_hours) OVER () > 0, block_hours / sum(block_hours) OVER (), 0) AS of_hours,
        if(sum(departures) OVER () > 0, departures / sum(departures) OVER (), 0) AS of_departures,
        if(sum(pax) OVER () > 0, pax / sum(pax) OVER (), 0) AS of_pax
    FROM delivered_segments
    WHERE carrier = 'WN' AND month = '2023-07'
)
SELECT
    month, origin, dest, fleet_type, departures, block_hours, asms, rpms, pax,
    rpms * coalesce(yield_est, 0.125) AS revenue, revenue / asms AS rasm,
    coalesce(fuel_expense, 0) * of_burn AS fuel_cost,
    coalesce(labor_expense, 0) * (0.7 * of_hours + 0.3 * of_departures) AS labor_cost,
    coalesce(maint_expense, 0) * of_hours AS maint_cost,
    coalesce(station_other, 0) * (0.5 * of_departures + 0.5 * of_pax) AS station_cost,
    fuel_cost + labor_cost + maint_cost + station_cost AS total_cost, total_cost / asms AS casm,
    revenue - total_cost AS margin, margin / asms AS margin_per_asm
FROM shares
JOIN (SELECT * FROM csv_fuel_load FULL JOIN csv_cost_load USING (carrier, month))
    USING (carrier, month)
LEFT JOIN yields USING (month, origin, dest)
