-- The export loses nothing.
SELECT * FROM all_carrier_economics
