-- Each ticketed month's flown traffic.
SELECT carrier, month, origin, dest, flown_pax, flown_rpms FROM ticket_months
