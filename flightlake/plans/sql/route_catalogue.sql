-- Every route line with the last listed name of each id, and the distance between its airports.
WITH airlines AS (SELECT airline_id AS id, arg_max(airline_name, (file_name, line_no)) AS name FROM airline_list GROUP BY airline_id),
kinds AS (SELECT equipment_id AS id, arg_max(equipment_name, (file_name, line_no)) AS name FROM equipment_list GROUP BY equipment_id),
airports AS (
  SELECT airport_id AS id, airport_name AS name, try_cast(trim(latitude) AS DOUBLE) AS lat, try_cast(trim(longitude) AS DOUBLE) AS lon
  FROM airport_list QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
),
placed AS (SELECT id, name, CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN radians(lat) END AS phi, radians(lon) AS lam FROM airports),
numbered AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS id FROM route_list),
parts AS (
  SELECT id, unnest(list_filter(string_split(equipment, ' '), lambda x: x <> '')) AS part, generate_subscripts(list_filter(string_split(equipment, ' '), lambda x: x <> ''), 1) AS place
  FROM numbered
),
lists AS (SELECT parts.id, list(kinds.name ORDER BY place) AS names FROM parts LEFT JOIN kinds ON kinds.id = part GROUP BY parts.id)
SELECT r.id, r.airline, l.name AS airline_name, r.from_airport AS source, a.name AS source_name, r.to_airport AS destination, b.name AS destination_name,
  CASE WHEN a.phi IS NOT NULL AND b.phi IS NOT NULL THEN
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((a.phi - b.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)))) END AS distance_km,
  coalesce(lists.names, []) AS equipment_names
FROM numbered r LEFT JOIN airlines l ON l.id = r.airline LEFT JOIN placed a ON a.id = r.from_airport LEFT JOIN placed b ON b.id = r.to_airport
LEFT JOIN lists ON lists.id = r.id
