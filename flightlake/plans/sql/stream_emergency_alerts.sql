-- Longest runs of neighbouring contacts with one emergency squawk and no gap over 1200 s, over keep-last contacts.
WITH last AS (
  SELECT icao24, last_contact, squawk, callsign FROM track_vectors
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
marked AS (
  SELECT *, lag(squawk) OVER w IS DISTINCT FROM squawk OR last_contact - lag(last_contact) OVER w > 1200 AS new
  FROM last WHERE squawk IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)
),
runs AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY icao24 ORDER BY last_contact) AS run FROM marked)
SELECT icao24, min(last_contact) AS first_contact, max(last_contact) AS last_contact, any_value(squawk) AS squawk,
  arg_max(callsign, last_contact) FILTER (callsign <> '') AS callsign, count(*) AS contacts
FROM runs WHERE squawk IN ('7500', '7600', '7700') GROUP BY icao24, run
