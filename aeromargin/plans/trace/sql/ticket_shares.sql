-- Each ticketed month's share, and whether traffic gave it none.
SELECT carrier, month, origin, dest, share, quarter_share IS NULL AS fallback
FROM ticket_months
LEFT JOIN market_seasonality USING (carrier, month, origin, dest)
