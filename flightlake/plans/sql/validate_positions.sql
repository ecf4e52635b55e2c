-- First invalid coordinate of every site.
SELECT site_id,
  CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'bad_latitude'
       WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'bad_longitude' END AS error
FROM sites
