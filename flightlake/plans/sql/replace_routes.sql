-- Stored routes: ids 1..N in file order, stops as an integer (empty as NULL).
SELECT row_number() OVER (ORDER BY file_name, line_no) AS id, airline, from_airport AS source, to_airport AS destination,
  codeshare, CASE WHEN trim(stops) = '' THEN NULL ELSE CAST(trim(stops) AS INTEGER) END AS stops, equipment
FROM route_list
