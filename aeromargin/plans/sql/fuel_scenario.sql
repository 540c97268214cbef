-- The routes among the best ten both before and after the shock.
SELECT
    origin, dest, fleet_type, rasm_b, casm_b, margin_b,
    round_even(rasm_s - rasm_b, 5) AS delta_rasm,
    round_even(casm_s - casm_b, 5) AS delta_casm,
    round_even(margin_s - margin_b, 0) AS delta_margin
FROM shocked_routes
WHERE carrier = 'WN' AND month = '2023-07' AND place_b <= 10 AND place_s <= 10
