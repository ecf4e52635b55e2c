-- Minimum and maximum latitude and longitude of every site's box.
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
areas AS (SELECT site_id, lat_min, lat_max, lon_min, lon_max FROM checked WHERE error IS NULL)
SELECT site_id, lat_min, lat_max, lon_min, lon_max FROM checked
