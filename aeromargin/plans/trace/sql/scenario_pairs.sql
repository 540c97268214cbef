-- The routes among a carrier's best ten in both runs.
SELECT * EXCLUDE (place_b, place_s)
FROM shocked_routes
WHERE month = '2023-07' AND place_b <= 10 AND place_s <= 10
