-- Positions at whole minutes: the contact of that second, or the point between its neighbours on the great circle.
WITH last AS (
  SELECT icao24, last_contact AS t, callsign, latitude AS lat, longitude AS lon, CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END AS alt
  FROM track_vectors WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
minutes AS (SELECT DISTINCT icao24, unnest(range(t - t % 60, t + 1261, 60)) AS m FROM last),
-- the latest contact not after the minute, and the earliest one not before it
before AS (SELECT m.icao24, m.m, l.* EXCLUDE (icao24) FROM minutes m ASOF JOIN last l ON m.icao24 = l.icao24 AND m.m >= l.t),
pairs AS (
  SELECT b.*, l.t AS t2, l.lat AS lat2, l.lon AS lon2, l.alt AS alt2
  FROM before b ASOF JOIN last l ON b.icao24 = l.icao24 AND b.m <= l.t WHERE l.t - b.t <= 1200
),
steps AS (
  SELECT *, CASE WHEN t2 > t THEN (m - t) / (t2 - t) ELSE 0 END AS f,
    cos(radians(lat)) * cos(radians(lon)) AS x1, cos(radians(lat)) * sin(radians(lon)) AS y1, sin(radians(lat)) AS z1,
    cos(radians(lat2)) * cos(radians(lon2)) AS x2, cos(radians(lat2)) * sin(radians(lon2)) AS y2, sin(radians(lat2)) AS z2
  FROM pairs
),
angles AS (SELECT *, 2 * asin(least(1, sqrt(pow(x1 - x2, 2) + pow(y1 - y2, 2) + pow(z1 - z2, 2)) / 2)) AS d FROM steps),
weights AS (SELECT *, CASE WHEN d < 1e-12 THEN 1 - f ELSE sin((1 - f) * d) / sin(d) END AS a, CASE WHEN d < 1e-12 THEN f ELSE sin(f * d) / sin(d) END AS b FROM angles)
SELECT icao24 AS icao, make_timestamp(m * 1000000) AS minute_at, callsign,
  CASE WHEN m = t THEN lat ELSE degrees(atan2(a * z1 + b * z2, sqrt(pow(a * x1 + b * x2, 2) + pow(a * y1 + b * y2, 2)))) END AS latitude,
  CASE WHEN m = t THEN lon ELSE degrees(atan2(a * y1 + b * y2, a * x1 + b * x2)) END AS longitude,
  CASE WHEN m = t THEN alt ELSE alt + f * (alt2 - alt) END AS baro_altitude
FROM weights
