-- The economics summed over fleets, with a month number that runs on across year ends.
SELECT
    carrier, month, origin, dest,
    left(month, 4)::INT * 12 + right(month, 2)::INT - 1 AS month_no,
    sum(departures) AS departures, sum(pax) AS pax, sum(asms) AS asms, sum(rpms) AS rpms,
    sum(revenue) AS revenue, sum(fuel_cost + labor_cost + maint_cost) AS flying_cost,
    sum(total_cost) AS total_cost, sum(margin) AS margin
FROM all_carrier_economics
GROUP BY ALL
