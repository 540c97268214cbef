-- Every segment with its standard burn rate and modelled burn.
SELECT
    *,
    (CASE fleet_type WHEN 'B737-800' THEN 880 WHEN 'B737-8' THEN 890 ELSE 800 END)::DOUBLE
        AS burn_rate,
    block_hours * burn_rate AS burn
FROM all_carrier_segments
