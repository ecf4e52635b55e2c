-- Airline code by 3-, else 2-character callsign prefix among listed non-empty ids.
WITH codes AS (SELECT DISTINCT airline_id AS code FROM airline_list WHERE airline_id IS NOT NULL AND airline_id <> '')
SELECT feed_file, feed_pos, callsign,
  CASE WHEN callsign IS NULL OR callsign = '' THEN NULL
       WHEN substring(callsign, 1, 3) IN (SELECT code FROM codes) THEN substring(callsign, 1, 3)
       WHEN substring(callsign, 1, 2) IN (SELECT code FROM codes) THEN substring(callsign, 1, 2) END AS airline
FROM state_vectors
