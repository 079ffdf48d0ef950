-- Each event's UTC time as its America/Santiago calendar date.
SELECT event_id, strftime(timezone('America/Santiago', timezone('UTC', ts)), '%Y%m%d') AS stamp FROM events
