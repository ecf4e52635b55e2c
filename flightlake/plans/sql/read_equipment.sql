-- One (id, name) per equipment id, the last line winning.
SELECT equipment_id AS id, equipment_name AS name FROM equipment_list
QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY file_name DESC, line_no DESC) = 1
