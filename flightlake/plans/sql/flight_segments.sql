-- Each aircraft's keep-last history split into flights at gaps of more than 1200 s.
WITH codes AS (SELECT DISTINCT airline_id AS code FROM airline_list WHERE airline_id IS NOT NULL AND airline_id <> ''),
cleaned AS (
  SELECT feed_file, feed_pos, icao24 AS icao, callsign, last_contact,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END AS baro_altitude
  FROM state_vectors
  WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)
),
last AS (
  SELECT *,
    CASE WHEN callsign IS NULL OR callsign = '' THEN NULL
         WHEN substring(callsign, 1, 3) IN (SELECT code FROM codes) THEN substring(callsign, 1, 3)
         WHEN substring(callsign, 1, 2) IN (SELECT code FROM codes) THEN substring(callsign, 1, 2) END AS airline
  FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY icao, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
gaps AS (SELECT *, last_contact - lag(last_contact) OVER (PARTITION BY icao ORDER BY last_contact) AS gap FROM last),
segs AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1200 THEN 1 ELSE 0 END)
    OVER (PARTITION BY icao ORDER BY last_contact ROWS UNBOUNDED PRECEDING) AS segment
  FROM gaps
)
SELECT icao, segment, min(last_contact) AS first_contact, max(last_contact) AS last_contact, count(*) AS contacts,
  arg_min_null(callsign, last_contact) AS callsign, arg_min_null(airline, last_contact) AS airline,
  arg_min(latitude, last_contact) AS start_latitude, arg_min(longitude, last_contact) AS start_longitude,
  arg_max(latitude, last_contact) AS end_latitude, arg_max(longitude, last_contact) AS end_longitude,
  max(baro_altitude) AS max_baro_altitude
FROM segs GROUP BY icao, segment
