-- Whether each filed month was flown.
SELECT carrier, month, count(fleet_type) > 0 AS flown
FROM filed_months
LEFT JOIN all_carrier_segments USING (carrier, month)
GROUP BY ALL
