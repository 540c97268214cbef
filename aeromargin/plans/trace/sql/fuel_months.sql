-- Fuel per carrier and month.
SELECT carrier, month, sum(fuel_expense) AS fuel_expense, sum(fuel_gallons) AS fuel_gallons
FROM kept_fuel
GROUP BY ALL
