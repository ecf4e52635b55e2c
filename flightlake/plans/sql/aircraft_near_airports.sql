-- Cleaned, tagged aircraft in the 10 km box of every valid airport.
WITH apt AS (
  SELECT airport_id, airport_name,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude
  FROM airport_list
  QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
),
ok AS (
  SELECT *, latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
            AND radius_km IS NOT NULL AND NOT isnan(radius_km) AS finite_in,
         latitude * pi() / 180.0 AS phi, longitude * pi() / 180.0 AS lam, 1000.0::DOUBLE * radius_km AS d
  FROM (SELECT airport_id AS site_id, latitude, longitude, 10::DOUBLE AS radius_km FROM apt)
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
codes AS (SELECT DISTINCT airline_id AS code FROM airline_list WHERE airline_id IS NOT NULL AND airline_id <> ''),
inside AS (
  SELECT a.site_id, v.* FROM areas a JOIN state_vectors v
    ON v.latitude BETWEEN a.lat_min AND a.lat_max AND v.longitude BETWEEN a.lon_min AND a.lon_max
  WHERE NOT isnan(v.latitude) AND NOT isnan(v.longitude)
),
last AS (
  SELECT * FROM inside
  QUALIFY row_number() OVER (PARTITION BY site_id, icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
),
near AS (
  SELECT site_id, icao24 AS icao, last_contact, callsign, CASE WHEN callsign IS NULL OR callsign = '' THEN NULL
       WHEN substring(callsign, 1, 3) IN (SELECT code FROM codes) THEN substring(callsign, 1, 3)
       WHEN substring(callsign, 1, 2) IN (SELECT code FROM codes) THEN substring(callsign, 1, 2) END AS airline, latitude, longitude,
    CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END AS baro_altitude, on_ground
  FROM last
)
SELECT site_id AS airport_id, icao, last_contact, callsign, airline, latitude, longitude, baro_altitude, on_ground FROM near
