-- Runs of contacts on the ground at one airport (at most 10 km away), with the callsigns sent between them.
WITH last AS (
  SELECT icao24, last_contact AS t, callsign, on_ground, latitude AS lat, longitude AS lon
  FROM track_vectors WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
airports AS (
  SELECT airport_id, try_cast(trim(latitude) AS DOUBLE) AS lat, try_cast(trim(longitude) AS DOUBLE) AS lon
  FROM airport_list QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
),
near AS (
  SELECT g.icao24, g.t, a.airport_id,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(g.lat - a.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(a.lat)) * pow(sin(radians(g.lon - a.lon) / 2), 2)))) AS km
  FROM last g JOIN airports a ON g.on_ground AND abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND abs(g.lat - a.lat) < 0.1
),
found AS (SELECT * FROM near WHERE km <= 10 QUALIFY row_number() OVER (PARTITION BY icao24, t ORDER BY km, airport_id) = 1),
placed AS (SELECT l.*, f.airport_id FROM last l LEFT JOIN found f USING (icao24, t)),
marked AS (
  SELECT *, row_number() OVER w = 1 OR NOT on_ground OR NOT lag(on_ground) OVER w OR lag(airport_id) OVER w IS DISTINCT FROM airport_id AS new
  FROM placed WINDOW w AS (PARTITION BY icao24 ORDER BY t)
),
runs AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY icao24 ORDER BY t) AS run FROM marked),
stops AS (SELECT icao24, run, any_value(airport_id) AS airport_id, min(t) AS t1, max(t) AS t2 FROM runs WHERE on_ground GROUP BY icao24, run),
ends AS (SELECT *, lag(t2) OVER w AS previous, lead(t1) OVER w AS following FROM stops WINDOW w AS (PARTITION BY icao24 ORDER BY t1))
SELECT e.icao24, e.airport_id, e.t1 AS first_contact, e.t2 AS last_contact,
  arg_max(l.callsign, l.t) FILTER (l.t < e.t1 AND l.t > coalesce(e.previous, l.t - 1)) AS inbound_callsign,
  arg_min(l.callsign, l.t) FILTER (l.t > e.t2 AND l.t < coalesce(e.following, l.t + 1)) AS outbound_callsign
FROM ends e LEFT JOIN last l ON l.icao24 = e.icao24 AND NOT l.on_ground AND l.callsign <> ''
GROUP BY ALL
