-- One row per set of tickets that are equal but for their arrival.
SELECT DISTINCT * EXCLUDE (received_at) FROM db1b_tickets
