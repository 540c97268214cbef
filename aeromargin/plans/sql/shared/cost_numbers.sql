-- The texts in the cost table that are numbers, with their values.
SELECT DISTINCT cell, try_cast(cell AS DOUBLE) AS number
FROM (
    SELECT unnest(
        [pilot_fly_ops, oth_flt_fly_ops, benefits_fly_ops, tot_dir_maint, tot_air_op_expenses]
    ) AS cell
    FROM p52_costs
)
WHERE regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(cell AS DOUBLE))
