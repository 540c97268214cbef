-- One carrier's whole history, with the run that wrote each month.
SELECT * EXCLUDE (carrier), if(month < '2023-01', 1, 2) AS run_no
FROM all_carrier_economics
WHERE carrier = 'WN'
