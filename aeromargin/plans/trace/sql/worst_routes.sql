-- Every carrier's 20 worst routes of one month.
SELECT * EXCLUDE (report)
FROM placed_routes
WHERE month = '2023-07' AND report = 'bottom' AND place <= 20
