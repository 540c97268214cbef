-- Each ticket's two text cells and their numbers.
SELECT
    mkt_id, t.passengers AS passengers_text, market_fare AS fare_text,
    coalesce(heads.number, 0) AS passengers, coalesce(paid.number, 0) AS revenue
FROM db1b_tickets t
LEFT JOIN ticket_numbers heads ON heads.cell = t.passengers
LEFT JOIN ticket_numbers paid ON paid.cell = t.market_fare
