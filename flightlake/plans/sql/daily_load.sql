-- What each daily run at 10:00 UTC takes, rejects, adds and finds held, and the keys held after it.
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
  SELECT snapshot_id, fetched_at, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS v
  FROM classified WHERE reason IS NULL AND jt = 'ARRAY'
),
vectors AS (
  SELECT snapshot_id, fetched_at, pos,
    v->>0 AS icao24, v->>1 AS callsign, v->>2 AS origin_country,
    TRY_CAST(v->>3 AS BIGINT) AS time_position, TRY_CAST(v->>4 AS BIGINT) AS last_contact,
    TRY_CAST(v->>5 AS DOUBLE) AS longitude, TRY_CAST(v->>6 AS DOUBLE) AS latitude, TRY_CAST(v->>7 AS DOUBLE) AS baro_altitude,
    TRY_CAST(v->>8 AS BOOLEAN) AS on_ground, TRY_CAST(v->>9 AS DOUBLE) AS velocity, TRY_CAST(v->>10 AS DOUBLE) AS true_track,
    TRY_CAST(v->>11 AS DOUBLE) AS vertical_rate, from_json(v->12, '["INTEGER"]') AS sensors,
    TRY_CAST(v->>13 AS DOUBLE) AS geo_altitude, v->>14 AS squawk, TRY_CAST(v->>15 AS BOOLEAN) AS spi,
    TRY_CAST(v->>16 AS INTEGER) AS position_source
  FROM exploded
),
limits AS (SELECT ceil(min(epoch(fetched_at)) / 86400.0 - 10 / 24.0) AS a, ceil(max(epoch(fetched_at)) / 86400.0 - 10 / 24.0) AS b FROM snapshots),
runs AS (SELECT unnest(generate_series(a::BIGINT, b::BIGINT)) AS run FROM limits),
taken AS (SELECT ceil(epoch(fetched_at) / 86400.0 - 10 / 24.0)::BIGINT AS run, count(*) AS snapshots, count(reason) AS rejected FROM classified GROUP BY 1),
keys AS (
  SELECT DISTINCT ceil(epoch(fetched_at) / 86400.0 - 10 / 24.0)::BIGINT AS run, icao24, last_contact FROM vectors
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND icao24 IS NOT NULL AND last_contact IS NOT NULL
),
firsts AS (SELECT run, run = min(run) OVER (PARTITION BY icao24, last_contact) AS new FROM keys),
added AS (SELECT run, count(*) FILTER (new) AS inserted, count(*) FILTER (NOT new) AS matched FROM firsts GROUP BY run)
SELECT make_timestamp((run * 86400 + 36000) * 1000000) AS run_at, coalesce(snapshots, 0) AS snapshots, coalesce(rejected, 0) AS rejected,
  coalesce(inserted, 0) AS inserted, coalesce(matched, 0) AS matched, CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY run) AS BIGINT) AS history_rows
FROM runs LEFT JOIN taken USING (run) LEFT JOIN added USING (run)
