-- Each ticketed month's passengers and revenue.
SELECT carrier, month, origin, dest, month_pax, month_revenue FROM ticket_months
