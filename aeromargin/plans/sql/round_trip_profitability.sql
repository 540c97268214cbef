-- Both directions of each airport pair per carrier and year.
SELECT
    *,
    coalesce(
        outbound_margin > 0 AND inbound_margin < 0 OR outbound_margin < 0 AND inbound_margin > 0,
        false
    ) AS mixed
FROM (
    SELECT
        carrier, left(month, 4)::INT AS year,
        least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b,
        sum(e.margin) FILTER (origin < dest) AS outbound_margin,
        sum(e.margin) FILTER (origin > dest) AS inbound_margin,
        sum(asms) AS asms, sum(revenue) AS revenue, sum(e.margin) AS margin
    FROM all_carrier_economics e
    WHERE origin <> dest
    GROUP BY ALL
)
