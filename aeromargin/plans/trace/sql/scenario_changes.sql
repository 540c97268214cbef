-- Shocked minus baseline for the routes that lead in both runs.
SELECT
    carrier, month, origin, dest, fleet_type, rasm_b, casm_b, margin_b,
    round_even(rasm_s - rasm_b, 5) AS delta_rasm, round_even(casm_s - casm_b, 5) AS delta_casm,
    round_even(margin_s - margin_b, 0) AS delta_margin
FROM scenario_pairs
