-- Twenty half-steps of proportional fitting: months on even steps, markets on odd ones.
WITH RECURSIVE month_shares AS (
    SELECT carrier, month, sum(pax) / sum(sum(pax)) OVER whole AS month_share
    FROM market_seasonality
    GROUP BY carrier, year, quarter, month
    HAVING sum(pax) > 0
    WINDOW whole AS (PARTITION BY carrier, year, quarter)
    QUALIFY count(*) OVER whole = 3
),
cells AS (
    SELECT
        carrier, year, quarter, month, origin, dest, month_pax AS start_pax, month_share,
        passengers AS market_target,
        count(*) OVER (PARTITION BY carrier, year, quarter, origin, dest) AS market_cells
    FROM ticket_months
    JOIN ticket_totals USING (carrier, year, quarter, origin, dest)
    JOIN month_shares USING (carrier, month)
    WHERE month_pax > 0 AND passengers > 0
),
fitted AS (
    SELECT
        0 AS step, start_pax AS pax, *,
        month_share * sum(market_target / market_cells) OVER (PARTITION BY carrier, year, quarter)
            AS month_target
    FROM cells
    UNION ALL
    SELECT
        step + 1,
        pax * if(
            step % 2 = 0,
            month_target / sum(pax) OVER (PARTITION BY carrier, month),
            market_target / sum(pax) OVER (PARTITION BY carrier, year, quarter, origin, dest)
        ),
        * EXCLUDE (step, pax)
    FROM fitted
    WHERE step < 20
)
SELECT carrier, month, origin, dest, start_pax, pax AS raked_pax FROM fitted WHERE step = 20
