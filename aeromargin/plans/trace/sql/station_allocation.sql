-- Station costs by departures and passengers.
SELECT
    carrier, month, origin, dest, fleet_type, station_other, departures_share, pax_share,
    station_other * (departures_share + pax_share) / 2 AS station_cost
FROM segment_shares
