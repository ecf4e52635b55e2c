-- Row counts of the replaced route, airport and airline tables.
SELECT 'route' AS table_name, count(*) AS row_count FROM route_list
UNION ALL SELECT 'airport', count(DISTINCT airport_id) FROM airport_list
UNION ALL SELECT 'airline', count(DISTINCT airline_id) FROM airline_list
