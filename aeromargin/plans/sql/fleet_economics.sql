-- The economics per carrier, year and aircraft type.
SELECT
    carrier, year, fleet_type, sum(departures)::BIGINT AS departures,
    sum(e.block_hours) AS block_hours, sum(e.asms) AS asms, sum(margin) AS margin,
    sum(e.asms) / sum(sum(e.asms)) OVER (PARTITION BY carrier, year) AS asm_share,
    sum(rpms) / sum(e.asms) AS load_factor, sum(revenue) / sum(e.asms) AS rasm,
    sum(total_cost) / sum(e.asms) AS casm,
    CASE WHEN sum(e.block_hours) > 0 THEN sum(total_cost) / sum(e.block_hours) END
        AS cost_per_block_hour,
    fleet_type NOT IN ('B737-700', 'B737-800', 'B737-8') AS fallback_burn
FROM (SELECT *, left(month, 4)::INT AS year FROM all_carrier_economics) e
GROUP BY carrier, year, fleet_type
