-- Per accepted boxed snapshot: vectors, unpositioned, and positioned outside the requested box.
WITH parsed AS (
  SELECT s.*, CASE WHEN json_valid(payload) THEN json_type(payload) END AS jt FROM snapshots s
),
arr AS (SELECT *, CASE WHEN jt = 'ARRAY' THEN from_json(payload, '["JSON"]') END AS elems FROM parsed),
classified AS (
  SELECT *,
    CASE WHEN jt = 'NULL' THEN NULL
         WHEN jt IS NULL OR jt <> 'ARRAY' OR NOT coalesce(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'ARRAY')), true) THEN 'malformed'
         WHEN len(list_filter(elems, lambda e: json_array_length(e) <> 17)) > 0 THEN 'bad_length' END AS reason,
    CAST(len(list_filter(elems, lambda e: json_array_length(e) <> 17)) AS INTEGER) AS bad
  FROM arr
),
exploded AS (
  SELECT snapshot_id, lamin, lamax, lomin, lomax, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS v
  FROM classified WHERE reason IS NULL AND jt = 'ARRAY'
),
vectors AS (
  SELECT snapshot_id, lamin, lamax, lomin, lomax, pos,
    v->>0 AS icao24, v->>1 AS callsign, v->>2 AS origin_country,
    TRY_CAST(v->>3 AS BIGINT) AS time_position, TRY_CAST(v->>4 AS BIGINT) AS last_contact,
    TRY_CAST(v->>5 AS DOUBLE) AS longitude, TRY_CAST(v->>6 AS DOUBLE) AS latitude, TRY_CAST(v->>7 AS DOUBLE) AS baro_altitude,
    TRY_CAST(v->>8 AS BOOLEAN) AS on_ground, TRY_CAST(v->>9 AS DOUBLE) AS velocity, TRY_CAST(v->>10 AS DOUBLE) AS true_track,
    TRY_CAST(v->>11 AS DOUBLE) AS vertical_rate, from_json(v->12, '["INTEGER"]') AS sensors,
    TRY_CAST(v->>13 AS DOUBLE) AS geo_altitude, v->>14 AS squawk, TRY_CAST(v->>15 AS BOOLEAN) AS spi,
    TRY_CAST(v->>16 AS INTEGER) AS position_source
  FROM exploded
),
boxed AS (SELECT * FROM classified WHERE reason IS NULL AND lamin IS NOT NULL AND lamax IS NOT NULL AND lomin IS NOT NULL AND lomax IS NOT NULL)
SELECT b.snapshot_id, count(v.snapshot_id) AS vectors,
  count(*) FILTER (WHERE v.snapshot_id IS NOT NULL AND (v.latitude IS NULL OR v.longitude IS NULL)) AS unpositioned,
  count(*) FILTER (WHERE v.latitude IS NOT NULL AND v.longitude IS NOT NULL
                   AND NOT (v.latitude BETWEEN b.lamin AND b.lamax AND v.longitude BETWEEN b.lomin AND b.lomax)) AS outside
FROM boxed b LEFT JOIN vectors v ON v.snapshot_id = b.snapshot_id
GROUP BY b.snapshot_id
