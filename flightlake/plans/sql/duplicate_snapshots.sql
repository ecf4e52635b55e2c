-- Snapshots repeating an earlier snapshot's rounded bounds and exact payload.
WITH k AS (
  SELECT snapshot_id, fetched_at, payload,
    min(snapshot_id) OVER (PARTITION BY round(lamin, 9), round(lamax, 9), round(lomin, 9), round(lomax, 9), payload) AS original_id
  FROM snapshots
)
SELECT snapshot_id, original_id, fetched_at FROM k WHERE snapshot_id <> original_id
