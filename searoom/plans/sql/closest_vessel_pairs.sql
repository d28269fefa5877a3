WITH best AS (
  SELECT min(place) AS place, count(*) AS n_encounters, count(DISTINCT floor(epoch(event_timestamp) / 86400)) AS n_days
  FROM encounter_support
  WHERE supported
  GROUP BY mmsi_a, mmsi_b
)
SELECT (row_number() OVER (ORDER BY place))::INT AS pair_rank,
  mmsi_a, mmsi_b, event_timestamp, time_gap_seconds, separation_m, n_encounters, n_days
FROM best JOIN encounter_ranking USING (place)
QUALIFY pair_rank <= 100
