SELECT mmsi, ts, latitude, longitude,
  sog IS NULL OR sog BETWEEN 0 AND 75 AS plausible_sog,
  prev_ts IS NULL OR (dt_prev > 0 AND implied_sog <= 75) AS plausible_step,
  coalesce(regexp_matches(lower(nav_status), 'anchor|moored|aground|not defined'), false) AS stationary_status,
  coalesce(sog >= 0.6 AND NOT isnan(sog), false) AS moving_by_sog,
  coalesce(step_km >= 0.04 AND dt_prev <= 1800, false) AS moving_by_step,
  plausible_sog AND plausible_step AND NOT stationary_status AND (moving_by_sog OR moving_by_step) AS kept
FROM track_diagnostics
