-- Vectors failing the position check, with the first reason.
SELECT * FROM (
  SELECT feed_file, feed_pos, icao24, last_contact, latitude, longitude,
    CASE WHEN longitude IS NULL OR isnan(longitude) OR latitude IS NULL OR isnan(latitude) THEN 'no_position'
         WHEN latitude < -90 OR latitude > 90 THEN 'bad_latitude'
         WHEN longitude < -180 OR longitude > 180 THEN 'bad_longitude' END AS reason
  FROM state_vectors
) WHERE reason IS NOT NULL
