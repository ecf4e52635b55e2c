-- Flights (gaps of 1200 s at most) between the airports nearest their ends, counted where route_list has that pair.
WITH codes AS (SELECT DISTINCT airline_id AS code FROM airline_list WHERE airline_id <> ''),
last AS (
  SELECT icao24, last_contact, latitude, longitude,
    CASE WHEN callsign IS NULL OR callsign = '' THEN NULL
         WHEN substring(callsign, 1, 3) IN (SELECT code FROM codes) THEN substring(callsign, 1, 3)
         WHEN substring(callsign, 1, 2) IN (SELECT code FROM codes) THEN substring(callsign, 1, 2) END AS airline
  FROM track_vectors WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
gaps AS (SELECT *, last_contact - lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS gap FROM last),
runs AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1200) OVER (PARTITION BY icao24 ORDER BY last_contact) AS run FROM gaps),
flights AS (
  SELECT icao24, run, arg_min(airline, last_contact) AS airline, arg_min(latitude, last_contact) AS lat1, arg_min(longitude, last_contact) AS lon1,
    arg_max(latitude, last_contact) AS lat2, arg_max(longitude, last_contact) AS lon2
  FROM runs GROUP BY icao24, run
),
airports AS (
  SELECT airport_id, try_cast(trim(latitude) AS DOUBLE) AS lat, try_cast(trim(longitude) AS DOUBLE) AS lon
  FROM airport_list QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
),
ends AS (SELECT icao24, run, 1 AS side, lat1 AS lat, lon1 AS lon FROM flights UNION ALL SELECT icao24, run, 2, lat2, lon2 FROM flights),
near AS (
  SELECT icao24, run, side, airport_id,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(e.lat - a.lat) / 2), 2) + cos(radians(e.lat)) * cos(radians(a.lat)) * pow(sin(radians(e.lon - a.lon) / 2), 2)))) AS km
  FROM ends e JOIN airports a ON abs(a.lat) <= 90 AND abs(a.lon) <= 180
),
found AS (SELECT * FROM near WHERE km <= 50 QUALIFY row_number() OVER (PARTITION BY icao24, run, side ORDER BY km, airport_id) = 1)
SELECT s.airport_id AS source, d.airport_id AS destination, f.airline, count(*) AS flights,
  EXISTS (SELECT 1 FROM route_list r WHERE r.from_airport = s.airport_id AND r.to_airport = d.airport_id AND r.airline = f.airline) AS listed
FROM flights f JOIN found s ON (s.icao24, s.run, s.side) = (f.icao24, f.run, 1) JOIN found d ON (d.icao24, d.run, d.side) = (f.icao24, f.run, 2)
WHERE EXISTS (SELECT 1 FROM route_list r WHERE r.from_airport = s.airport_id AND r.to_airport = d.airport_id)
GROUP BY s.airport_id, d.airport_id, f.airline
