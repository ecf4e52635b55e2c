-- Distinct aircraft and stored contacts per airline code and UTC day of the keep-last history.
WITH codes AS (SELECT DISTINCT airline_id AS code FROM airline_list WHERE airline_id IS NOT NULL AND airline_id <> ''),
cleaned AS (SELECT feed_file, feed_pos, icao24 AS icao, callsign, time_position, last_contact,
  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END AS baro_altitude,
  on_ground,
  CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity,
  CASE WHEN isnan(true_track) THEN NULL ELSE true_track END AS true_track,
  CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END AS vertical_rate,
  CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END AS geo_altitude FROM state_vectors WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)),
last AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY icao, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
tagged AS (SELECT *, CASE WHEN callsign IS NULL OR callsign = '' THEN NULL
       WHEN substring(callsign, 1, 3) IN (SELECT code FROM codes) THEN substring(callsign, 1, 3)
       WHEN substring(callsign, 1, 2) IN (SELECT code FROM codes) THEN substring(callsign, 1, 2) END AS airline FROM last)
SELECT airline, DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS contact_date,
  count(DISTINCT icao) AS aircraft, count(*) AS contacts
FROM tagged GROUP BY ALL
