-- Every route in both reports of its carrier and month, with its place there.
SELECT
    report,
    row_number() OVER (
        PARTITION BY carrier, month, report
        ORDER BY if(report = 'top', -margin, margin), origin, dest, fleet_type
    )::INT AS place,
    * EXCLUDE (report)
FROM (SELECT *, unnest(['top', 'bottom']) AS report FROM all_carrier_economics)
