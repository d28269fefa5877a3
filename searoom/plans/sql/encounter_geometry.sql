SELECT mmsi_a, mmsi_b, start_ts,
  CASE WHEN cog_a >= 0 AND cog_a < 360 AND cog_b >= 0 AND cog_b < 360
    THEN round(least(abs(cog_a - cog_b), 360 - abs(cog_a - cog_b)), 1) END AS course_diff_deg,
  CASE WHEN course_diff_deg IS NULL THEN 'unknown' WHEN course_diff_deg < 67.5 THEN 'same_way'
    WHEN course_diff_deg > 170 THEN 'head_on' ELSE 'crossing' END AS situation,
  CASE WHEN course_diff_deg IS NOT NULL THEN round(sqrt(
    pow(sog_a * sin(radians(cog_a)) - sog_b * sin(radians(cog_b)), 2)
    + pow(sog_a * cos(radians(cog_a)) - sog_b * cos(radians(cog_b)), 2)), 3) END AS relative_speed_kn
FROM episode_closest_pairs
