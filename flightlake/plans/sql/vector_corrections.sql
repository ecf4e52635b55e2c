-- Keys delivered with at least two distinct contents of the 17 fields.
SELECT icao24, last_contact,
  count(DISTINCT {'icao24': icao24, 'callsign': callsign, 'origin_country': origin_country, 'time_position': time_position,
    'last_contact': last_contact, 'longitude': longitude, 'latitude': latitude, 'baro_altitude': baro_altitude,
    'on_ground': on_ground, 'velocity': velocity, 'true_track': true_track, 'vertical_rate': vertical_rate,
    'sensors': sensors, 'geo_altitude': geo_altitude, 'squawk': squawk, 'spi': spi, 'position_source': position_source}) AS versions,
  count(*) AS arrivals, min(feed_file) AS first_file, max(feed_file) AS last_file
FROM state_vectors
GROUP BY icao24, last_contact
HAVING versions >= 2
