WITH ais_reports AS (SELECT * FROM on_time_reports)
SELECT to_timestamp(opening) AS window_start, to_timestamp(opening + 1200) AS window_end,
  count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels, avg(sog) FILTER (sog BETWEEN 0 AND 75) AS avg_sog
FROM (SELECT *, floor(epoch(ts) / 600) * 600 - unnest([0, 600]) AS opening FROM ({area_points}))
GROUP BY opening
