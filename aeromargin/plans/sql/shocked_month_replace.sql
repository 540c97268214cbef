-- One carrier's whole history, with one month's fuel cost up by 10%.
SELECT
    * EXCLUDE (carrier, extra) REPLACE (
        fuel_cost + extra AS fuel_cost,
        total_cost + extra AS total_cost,
        (total_cost + extra) / asms AS casm,
        margin - extra AS margin,
        (margin - extra) / asms AS margin_per_asm
    ),
    if(month = '2023-07', 'shocked', 'baseline') AS scenario
FROM (SELECT *, if(month = '2023-07', 0.1 * fuel_cost, 0) AS extra FROM all_carrier_economics)
WHERE carrier = 'WN'
