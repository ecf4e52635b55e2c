-- Aircraft in the default box, cleaned, tagged, last arrival per (icao, last_contact).
WITH codes AS (SELECT DISTINCT airline_id AS code FROM airline_list WHERE airline_id IS NOT NULL AND airline_id <> ''),
inside AS (
  SELECT * FROM state_vectors
  WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND latitude BETWEEN 37.152942091 AND 40.750946798 AND longitude BETWEEN -79.761368682 AND -75.134742429
),
last AS (
  SELECT * FROM inside
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
cleaned AS (SELECT icao24 AS icao, callsign, time_position, last_contact,
  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END AS baro_altitude,
  on_ground,
  CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity,
  CASE WHEN isnan(true_track) THEN NULL ELSE true_track END AS true_track,
  CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END AS vertical_rate,
  CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END AS geo_altitude FROM last)
SELECT icao, callsign, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track,
  vertical_rate, geo_altitude,
  CASE WHEN callsign IS NULL OR callsign = '' THEN NULL
       WHEN substring(callsign, 1, 3) IN (SELECT code FROM codes) THEN substring(callsign, 1, 3)
       WHEN substring(callsign, 1, 2) IN (SELECT code FROM codes) THEN substring(callsign, 1, 2) END AS airline
FROM cleaned
