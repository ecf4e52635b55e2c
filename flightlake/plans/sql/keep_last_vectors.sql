-- Last arrival per (icao24, last_contact).
SELECT * FROM state_vectors
QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY feed_file DESC, feed_pos DESC) = 1
