-- Pairs of airborne aircraft less than 9.26 km, 304.8 m and 11 s apart, over both feeds' keep-last rows.
WITH last AS (
  SELECT * FROM (SELECT * FROM state_vectors UNION ALL BY NAME SELECT * FROM track_vectors)
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
air AS (
  SELECT lower(icao24) AS icao, last_contact AS t, radians(latitude) AS phi, radians(longitude) AS lam, baro_altitude AS h
  FROM last
  WHERE NOT on_ground AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT a.icao AS icao_a, b.icao AS icao_b, least(a.t, b.t) AS t,
    2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin((a.phi - b.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)))) AS m
  FROM air a JOIN air b ON a.icao < b.icao AND b.t BETWEEN a.t - 10 AND a.t + 10 AND abs(a.h - b.h) < 304.8
)
SELECT icao_a, icao_b, count(*) AS conflicts, min(t) AS first_contact, min(m) AS min_distance_m
FROM pairs WHERE m < 9260 GROUP BY icao_a, icao_b
