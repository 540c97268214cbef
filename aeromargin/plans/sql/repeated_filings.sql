-- Rows that are equal but for their arrival, per table and carrier.
WITH sets(table_name, code, copies, measure) AS (
    SELECT 't100_traffic', carrier, copies, passengers
    FROM (SELECT * EXCLUDE (received_at), count(*) AS copies FROM t100_traffic GROUP BY ALL)
    UNION ALL
    SELECT 'db1b_tickets', reporting_carrier, copies, number
    FROM (SELECT * EXCLUDE (received_at), count(*) AS copies FROM db1b_tickets GROUP BY ALL)
    LEFT JOIN ticket_numbers ON cell = market_fare
    UNION ALL
    SELECT 'p12a_fuel', carrier, copies, sdomt_cost
    FROM (SELECT * EXCLUDE (received_at), count(*) AS copies FROM p12a_fuel GROUP BY ALL)
    UNION ALL
    SELECT 'p52_costs', carrier, copies, number
    FROM (SELECT * EXCLUDE (received_at), count(*) AS copies FROM p52_costs GROUP BY ALL)
    LEFT JOIN cost_numbers ON cell = tot_air_op_expenses
)
SELECT
    table_name, upper(regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS carrier,
    sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS surplus_rows,
    sum((copies - 1) * if(isfinite(measure), measure, 0)) AS surplus_amount
FROM sets
WHERE carrier <> ''
GROUP BY ALL
