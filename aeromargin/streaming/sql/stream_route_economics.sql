-- The stream ends with the economics of a full rebuild.
SELECT * EXCLUDE (departures, block_hours, pax, rasm, casm, margin_per_asm)
FROM all_carrier_economics
