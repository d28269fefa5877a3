WITH hops AS (
  SELECT mmsi, lag(zone_id) OVER in_turn AS from_zone_id, zone_id AS to_zone_id,
    epoch(entered_ts) - epoch(lag(left_ts) OVER in_turn) AS trip_s
  FROM zone_visits
  WHERE zone_kind = 'harbour'
  WINDOW in_turn AS (PARTITION BY mmsi ORDER BY entered_ts, zone_id)
)
SELECT from_zone_id, to_zone_id, count(*) AS n_trips, count(DISTINCT mmsi) AS n_vessels,
  median(trip_s) / 60 AS median_minutes
FROM hops
WHERE from_zone_id != to_zone_id AND trip_s > 0 AND trip_s <= 43200
GROUP BY ALL
