-- The reference bundle as one tagged row set.
SELECT 'airline' AS kind, airline_id AS id, NULL::BIGINT AS seq, airline_name AS name, NULL AS latitude, NULL AS longitude,
  NULL AS airline, NULL AS source, NULL AS destination, NULL AS codeshare, NULL AS stops, NULL AS equipment
FROM airline_list
QUALIFY row_number() OVER (PARTITION BY airline_id ORDER BY file_name DESC, line_no DESC) = 1
UNION ALL
SELECT 'airport', airport_id, NULL, airport_name, latitude, longitude, NULL, NULL, NULL, NULL, NULL, NULL
FROM airport_list
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
UNION ALL
SELECT 'route', NULL, row_number() OVER (ORDER BY file_name, line_no), NULL, NULL, NULL, airline, from_airport, to_airport,
  codeshare, stops, equipment
FROM route_list
