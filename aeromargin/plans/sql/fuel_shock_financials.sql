-- The financials with one month's fuel expense up by 10%.
SELECT * REPLACE (fuel_expense * if(month = '2023-07', 1.1, 1) AS fuel_expense) FROM fact_financials
