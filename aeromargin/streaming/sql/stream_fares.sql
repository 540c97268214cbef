-- The fare facts, with the number of tickets in their quarter.
SELECT f.*, tickets AS quarter_tickets
FROM all_carrier_fares f
JOIN ticket_months USING (carrier, month, origin, dest)
