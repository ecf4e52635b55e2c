-- The most stays that cover one second of a UTC day, per valid site; a stay is a run of contacts inside its box.
WITH ok AS (
  SELECT *, latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
            AND radius_km IS NOT NULL AND NOT isnan(radius_km) AS finite_in,
         latitude * pi() / 180.0 AS phi, longitude * pi() / 180.0 AS lam, 1000.0::DOUBLE * radius_km AS d
  FROM sites
),
rad AS (
  SELECT *, sqrt(((6378137.0::DOUBLE * 6378137.0::DOUBLE * cos(phi)) * (6378137.0::DOUBLE * 6378137.0::DOUBLE * cos(phi))
                 + (6356752.3::DOUBLE * 6356752.3::DOUBLE * sin(phi)) * (6356752.3::DOUBLE * 6356752.3::DOUBLE * sin(phi)))
               / ((6378137.0::DOUBLE * cos(phi)) * (6378137.0::DOUBLE * cos(phi)) + (6356752.3::DOUBLE * sin(phi)) * (6356752.3::DOUBLE * sin(phi)))) AS r
  FROM ok
),
box AS (
  SELECT site_id, latitude, longitude, radius_km,
    CASE WHEN finite_in THEN (phi - d / r) * 180.0 / pi() END AS lat1,
    CASE WHEN finite_in THEN (phi + d / r) * 180.0 / pi() END AS lat2,
    CASE WHEN finite_in THEN (lam - d / (r * cos(phi))) * 180.0 / pi() END AS lon1,
    CASE WHEN finite_in THEN (lam + d / (r * cos(phi))) * 180.0 / pi() END AS lon2
  FROM rad
),
checked AS (
  SELECT *,
    CASE WHEN lat1 IS NULL OR isnan(lat1) OR lat1 < -90 OR lat1 > 90 THEN 'corner1_latitude'
         WHEN lon1 IS NULL OR isnan(lon1) OR lon1 < -180 OR lon1 > 180 THEN 'corner1_longitude'
         WHEN lat2 IS NULL OR isnan(lat2) OR lat2 < -90 OR lat2 > 90 THEN 'corner2_latitude'
         WHEN lon2 IS NULL OR isnan(lon2) OR lon2 < -180 OR lon2 > 180 THEN 'corner2_longitude' END AS error,
    least(lat1, lat2) AS lat_min, greatest(lat1, lat2) AS lat_max, least(lon1, lon2) AS lon_min, greatest(lon1, lon2) AS lon_max
  FROM box
),
areas AS (SELECT site_id, lat_min, lat_max, lon_min, lon_max FROM checked WHERE error IS NULL),
last AS (
  SELECT icao24, last_contact AS t, latitude, longitude
  FROM (SELECT * FROM state_vectors UNION ALL BY NAME SELECT * FROM track_vectors)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY t) AS n FROM last),
inside AS (
  SELECT a.site_id, v.icao24, v.t, v.n FROM areas a JOIN numbered v
    ON v.latitude BETWEEN a.lat_min AND a.lat_max AND v.longitude BETWEEN a.lon_min AND a.lon_max
),
marked AS (
  SELECT *, coalesce(n - lag(n) OVER w > 1 OR t - lag(t) OVER w > 1200, true) AS new
  FROM inside WINDOW w AS (PARTITION BY site_id, icao24 ORDER BY t)
),
runs AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY site_id, icao24 ORDER BY t) AS run FROM marked),
stays AS (SELECT site_id, icao24, min(t) AS t1, max(t) AS t2 FROM runs GROUP BY site_id, icao24, run),
-- a count can only rise where a stay or a day begins
moments AS (
  SELECT site_id, t1 AS sec FROM stays
  UNION SELECT site_id, unnest(range((t1 // 86400 + 1) * 86400, t2 + 1, 86400)) FROM stays
),
counts AS (SELECT m.site_id, m.sec, count(*) AS aircraft FROM moments m JOIN stays s ON s.site_id = m.site_id AND m.sec BETWEEN s.t1 AND s.t2 GROUP BY ALL)
SELECT site_id, DATE '1970-01-01' + CAST(sec // 86400 AS INTEGER) AS contact_date, aircraft, sec AS peak_at
FROM counts QUALIFY row_number() OVER (PARTITION BY site_id, sec // 86400 ORDER BY aircraft DESC, sec) = 1
