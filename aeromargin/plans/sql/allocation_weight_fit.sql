-- The least-squares blend of two activities per carrier and bucket, kept between 0 and 1.
WITH activity AS (
    SELECT
        carrier, entity_id, year, quarter, sum(ramp_to_ramp) AS minutes,
        sum(departures_performed) AS departures, sum(passengers) AS pax
    FROM kept_traffic
    GROUP BY ALL
),
spending AS (
    SELECT
        carrier, entity_id, year, quarter,
        [sum(labor_expense), sum(maint_expense), sum(station_other)] AS costs
    FROM kept_costs
    GROUP BY carrier, entity_id, year, quarter
),
shares AS (
    SELECT
        carrier, cost_bucket, cost / sum(cost) OVER units AS y,
        one / sum(one) OVER units AS a, two / sum(two) OVER units AS b
    FROM (
        SELECT
            *, unnest(['labor', 'maintenance', 'station_other']) AS cost_bucket,
            unnest(costs) AS cost,
            unnest([minutes, minutes, departures]) AS one,
            unnest([departures, departures, pax]) AS two
        FROM activity JOIN spending USING (carrier, entity_id, year, quarter)
    )
    WHERE cost > 0 AND one > 0 AND two > 0
    WINDOW units AS (PARTITION BY carrier, year, quarter, cost_bucket)
)
SELECT *, 1 - first_weight AS second_weight
FROM (
    SELECT
        carrier, cost_bucket, count(*) AS observations,
        CASE WHEN sum((a - b) ** 2) >= 1e-12 THEN
            least(greatest(sum((y - b) * (a - b)) / sum((a - b) ** 2), 0), 1)
        END AS first_weight
    FROM shares
    GROUP BY carrier, cost_bucket
)
