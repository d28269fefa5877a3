WITH nearby AS (
  SELECT mmsi_a, mmsi_b, start_ts, e.mmsi, ts, ts < closest_ts AS is_before, ts > closest_ts AS is_after,
    if(sog BETWEEN 0 AND 75, sog, NULL) AS speed, if(cog >= 0 AND cog < 360, cog, NULL) AS course
  FROM (SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi FROM encounter_episodes) e
  LEFT JOIN track_fixes f ON f.mmsi = e.mmsi AND abs(epoch(ts) - epoch(closest_ts)) <= 600
), turned AS (
  SELECT *,
    abs(course - arg_max(course, ts) FILTER (is_before) OVER (PARTITION BY mmsi_a, mmsi_b, start_ts, mmsi)) AS turn
  FROM nearby
)
SELECT mmsi_a, mmsi_b, start_ts, mmsi, count(*) FILTER (is_before) AS n_before, count(*) FILTER (is_after) AS n_after,
  avg(speed) FILTER (is_before) AS sog_before, avg(speed) FILTER (is_after) AS sog_after,
  round(max(least(turn, 360 - turn)) FILTER (is_after), 1) AS turn_deg
FROM turned
GROUP BY ALL
