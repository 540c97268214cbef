-- What the export must give back: each segment with its fare and its month's fuel expense.
SELECT s.*, yield_est, avg_fare, fuel_expense
FROM all_carrier_segments s
LEFT JOIN all_carrier_fares USING (carrier, month, origin, dest)
LEFT JOIN all_carrier_financials USING (carrier, month)
