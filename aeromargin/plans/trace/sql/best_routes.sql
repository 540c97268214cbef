-- Every carrier's 20 best routes of one month.
SELECT * EXCLUDE (report)
FROM placed_routes
WHERE month = '2023-07' AND report = 'top' AND place <= 20
