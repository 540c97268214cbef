-- Every route's place before and after a 10% fuel shock.
SELECT
    carrier, month, origin, dest, fleet_type, margin_b, margin_s, place_b, place_s,
    place_s - place_b AS places_lost, margin_b >= 0 AND margin_s < 0 AS turns_to_loss
FROM shocked_routes
