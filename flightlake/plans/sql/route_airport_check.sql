-- Route lines naming an airline or airport missing from the lists.
WITH r AS (SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, * FROM route_list),
c AS (
  SELECT seq, airline, from_airport, to_airport,
    airline NOT IN (SELECT airline_id FROM airline_list) AS unknown_airline,
    from_airport NOT IN (SELECT airport_id FROM airport_list) AS unknown_from,
    to_airport NOT IN (SELECT airport_id FROM airport_list) AS unknown_to
  FROM r
)
SELECT * FROM c WHERE unknown_airline OR unknown_from OR unknown_to
