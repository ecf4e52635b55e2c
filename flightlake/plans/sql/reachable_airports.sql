-- Levels of flights from the airport nearest to the default site, with the least length at the first level that reaches each airport.
WITH RECURSIVE airports AS (
  SELECT airport_id AS id, try_cast(trim(latitude) AS DOUBLE) AS lat, try_cast(trim(longitude) AS DOUBLE) AS lon
  FROM airport_list QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY file_name DESC, line_no DESC) = 1
),
placed AS (SELECT id, radians(lat) AS phi, radians(lon) AS lam FROM airports WHERE abs(lat) <= 90 AND abs(lon) <= 180),
origin AS (
  SELECT id FROM placed
  ORDER BY asin(sqrt(pow(sin((phi - radians(38.9519444444)) / 2), 2) + cos(phi) * cos(radians(38.9519444444)) * pow(sin((lam - radians(-77.4480555556)) / 2), 2))), id LIMIT 1
),
legs AS (
  SELECT DISTINCT a.id AS a, b.id AS b,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((a.phi - b.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)))) AS km
  FROM route_list r JOIN placed a ON a.id = r.from_airport JOIN placed b ON b.id = r.to_airport
),
-- every level keeps what all levels before it reached, as one map
walk AS (
  SELECT 0 AS flights, MAP {id: 0.0::DOUBLE} AS last, [id] AS seen FROM origin
  UNION ALL
  SELECT any_value(w.flights) + 1, map(list(b), list(km)), list_concat(any_value(w.seen), list(b))
  FROM (
    SELECT w.flights, w.seen, l.b, min(e.value + l.km) AS km
    FROM (SELECT flights, seen, unnest(map_entries(last)) AS e FROM walk) w JOIN legs l ON l.a = w.e.key
    WHERE NOT list_contains(w.seen, l.b) GROUP BY w.flights, w.seen, l.b
  ) w HAVING count(*) > 0
)
SELECT e.key AS airport_id, flights, e.value AS distance_km FROM (SELECT flights, unnest(map_entries(last)) AS e FROM walk)
