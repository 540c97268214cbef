-- Every route before and after a 10% rise in fuel expense, with its place in both runs.
SELECT
    *,
    row_number() OVER (PARTITION BY carrier, month ORDER BY margin_b DESC, origin, dest, fleet_type)
        AS place_b,
    row_number() OVER (PARTITION BY carrier, month ORDER BY margin_s DESC, origin, dest, fleet_type)
        AS place_s
FROM (
    SELECT
        carrier, month, origin, dest, fleet_type,
        rasm AS rasm_b, casm AS casm_b, margin AS margin_b, rasm AS rasm_s,
        (total_cost + 0.1 * fuel_cost) / asms AS casm_s, margin - 0.1 * fuel_cost AS margin_s
    FROM all_carrier_economics
)
