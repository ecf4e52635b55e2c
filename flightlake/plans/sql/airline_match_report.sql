-- Positioned vectors and distinct aircraft per way the airline tag was found.
WITH codes AS (SELECT DISTINCT airline_id AS code FROM airline_list WHERE airline_id IS NOT NULL AND airline_id <> ''),
classed AS (
  SELECT icao24,
    CASE WHEN callsign IS NULL OR callsign = '' THEN 'none'
         WHEN substring(callsign, 1, 3) IN (SELECT code FROM codes) THEN 'three'
         WHEN substring(callsign, 1, 2) IN (SELECT code FROM codes) THEN 'two'
         ELSE 'none' END AS match
  FROM state_vectors WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)
),
classes AS (SELECT * FROM (VALUES ('three'), ('two'), ('none')) t(match))
SELECT c.match, count(k.icao24) AS vectors, count(DISTINCT k.icao24) AS aircraft
FROM classes c LEFT JOIN classed k ON k.match = c.match
GROUP BY c.match
