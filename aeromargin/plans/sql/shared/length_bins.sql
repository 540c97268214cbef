-- The eight stage-length bins; each excludes its lower edge and includes its upper.
SELECT *
FROM (
    VALUES
        (1, '<250', -1, 250), (2, '250-500', 250, 500), (3, '500-750', 500, 750),
        (4, '750-1000', 750, 1000), (5, '1000-1500', 1000, 1500), (6, '1500-2000', 1500, 2000),
        (7, '2000-3000', 2000, 3000), (8, '3000-5000', 3000, 5000)
) bins(bin_no, stage_bin, low, high)
