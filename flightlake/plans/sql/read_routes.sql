-- Route lines in file order, numbered 1..N.
SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, airline, from_airport AS "from", to_airport AS "to",
  codeshare, stops, equipment
FROM route_list
