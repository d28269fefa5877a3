WITH judged AS (
  SELECT mmsi, moving_by_sog OR moving_by_step AS moves,
    CASE WHEN dt_prev = 0 THEN 1 WHEN NOT plausible_step THEN 2 WHEN NOT plausible_sog THEN 3
      WHEN stationary_status THEN 4 WHEN NOT kept THEN 5 ELSE 6 END AS reason
  FROM cleaning_verdicts JOIN track_diagnostics USING (mmsi, ts, latitude, longitude)
)
SELECT mmsi, n_reports, n_reports - count(*) AS n_repeats,
  count(*) FILTER (reason = 1) AS n_same_second, count(*) FILTER (reason = 2) AS n_jumps,
  count(*) FILTER (reason = 3) AS n_bad_sog, count(*) FILTER (reason = 4) AS n_stationary_status,
  count(*) FILTER (reason = 5) AS n_still, count(*) FILTER (reason = 6) AS n_moving,
  count(*) FILTER (reason = 4 AND moves) AS n_status_conflicts
FROM judged JOIN (SELECT mmsi, count(*) AS n_reports FROM area_points GROUP BY mmsi) USING (mmsi)
GROUP BY mmsi, n_reports
