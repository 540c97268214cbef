-- Coverage beside its inputs.
SELECT carrier, month, origin, dest, pax, flown_pax, coverage
FROM ticket_months
JOIN all_carrier_fares USING (carrier, month, origin, dest)
