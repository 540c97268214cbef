-- Up to ten passes in which the remaining markets bear the whole station cost.
WITH RECURSIVE passes AS (
    SELECT
        0 AS pass_no, 0::DOUBLE AS margin, carrier, month, origin, dest, departures, pax,
        revenue - flying_cost AS surplus, station_other
    FROM market_results
    JOIN all_carrier_financials USING (carrier, month)
    UNION ALL
    SELECT
        pass_no + 1,
        surplus - station_other * (
            0.5 * if(sum(departures) OVER core > 0, departures / sum(departures) OVER core, 0)
            + 0.5 * if(sum(pax) OVER core > 0, pax / sum(pax) OVER core, 0)
        ),
        * EXCLUDE (pass_no, margin)
    FROM passes
    WHERE margin >= 0 AND pass_no < 10
    WINDOW core AS (PARTITION BY carrier, month)
)
SELECT
    carrier, month, origin, dest,
    CASE WHEN arg_max(margin, pass_no) < 0 THEN max(pass_no) END AS dropped_round,
    arg_max(margin, pass_no) AS last_margin
FROM passes
GROUP BY carrier, month, origin, dest
