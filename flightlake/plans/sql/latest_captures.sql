-- Latest capture of every box rounded to 9 decimals, with the number of captures.
SELECT round(lamin, 9) AS lamin, round(lamax, 9) AS lamax, round(lomin, 9) AS lomin, round(lomax, 9) AS lomax,
  max(snapshot_id) AS snapshot_id, arg_max(fetched_at, snapshot_id) AS fetched_at, count(*) AS captures
FROM snapshots
GROUP BY round(lamin, 9), round(lamax, 9), round(lomin, 9), round(lomax, 9)
