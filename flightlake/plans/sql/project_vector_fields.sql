-- The 12 fields of interest of every vector, NaN as NULL.
SELECT feed_file, feed_pos, icao24 AS icao, callsign, time_position, last_contact,
  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END AS baro_altitude,
  on_ground,
  CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity,
  CASE WHEN isnan(true_track) THEN NULL ELSE true_track END AS true_track,
  CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END AS vertical_rate,
  CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END AS geo_altitude
FROM state_vectors
