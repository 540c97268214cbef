-- Kept tickets with passengers and revenue, and their fare per passenger.
SELECT *, revenue / passengers AS fare
FROM kept_tickets
WHERE passengers > 0 AND revenue > 0
