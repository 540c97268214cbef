-- Yield and average fare beside their inputs.
SELECT carrier, month, origin, dest, month_revenue, flown_rpms, yield_est, avg_fare
FROM ticket_months
JOIN all_carrier_fares USING (carrier, month, origin, dest)
