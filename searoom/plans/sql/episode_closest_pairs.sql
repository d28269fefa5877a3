WITH opened AS (
  SELECT *, coalesce(epoch(event_timestamp) - epoch(lag(event_timestamp) OVER in_time) > 600, true) AS opens
  FROM encounter_ranking
  WINDOW in_time AS (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp, place)
), spans AS (
  SELECT min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts, count(*) AS n_pairs, min(place) AS place
  FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp) AS episode FROM opened)
  GROUP BY mmsi_a, mmsi_b, episode
)
SELECT * FROM spans JOIN encounter_ranking USING (place)
