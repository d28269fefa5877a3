WITH moments AS (
  SELECT DISTINCT unnest([mmsi_a, mmsi_b]) AS mmsi, event_timestamp FROM encounter_pairs
), support AS (
  SELECT m.mmsi, m.event_timestamp, count(*) AS n, count(*) FILTER (p.ts < m.event_timestamp) AS n_before,
    count(*) FILTER (p.ts > m.event_timestamp) AS n_after, avg(p.sog) AS avg_sog
  FROM moments m JOIN moving_points p ON p.mmsi = m.mmsi AND abs(epoch(p.ts) - epoch(m.event_timestamp)) <= 600
  GROUP BY ALL
)
SELECT e.*, a.n AS points_a, a.n_before AS before_a, a.n_after AS after_a, a.avg_sog AS avg_sog_a,
  b.n AS points_b, b.n_before AS before_b, b.n_after AS after_b, b.avg_sog AS avg_sog_b,
  least(a.n, b.n) >= 4 AND least(a.n_before, a.n_after, b.n_before, b.n_after) >= 1 AS supported
FROM encounter_ranking e
JOIN support a ON a.mmsi = e.mmsi_a AND a.event_timestamp = e.event_timestamp
JOIN support b ON b.mmsi = e.mmsi_b AND b.event_timestamp = e.event_timestamp
