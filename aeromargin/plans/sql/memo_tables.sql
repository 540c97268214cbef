-- The month's 20 best and 20 worst routes.
SELECT * EXCLUDE (carrier)
FROM placed_routes
WHERE carrier = 'WN' AND month = '2023-07' AND place <= 20
