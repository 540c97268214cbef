-- The largest cost cell and the unit that it implies.
SELECT largest_cell, if(largest_cell >= 1e9, 1, 1000)::DOUBLE AS unit
FROM (SELECT max(largest_cell) AS largest_cell FROM clean_costs)
