-- One (id, name) per airline id, the last line winning.
SELECT airline_id AS id, airline_name AS name FROM airline_list
QUALIFY row_number() OVER (PARTITION BY airline_id ORDER BY file_name DESC, line_no DESC) = 1
