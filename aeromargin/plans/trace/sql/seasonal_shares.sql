-- Each flown month's share of its market's quarter.
SELECT
    carrier, month, origin, dest, pax AS flown_pax,
    (sum(pax) OVER (PARTITION BY carrier, year, quarter, origin, dest))::BIGINT AS quarter_pax,
    quarter_share AS share
FROM market_seasonality
