WITH occupied AS (
  SELECT bucket_t, bucket_x, bucket_y, count(*) AS n_points, count(DISTINCT mmsi) AS n_vessels
  FROM space_time_cells
  GROUP BY ALL
)
SELECT o.* EXCLUDE (near_t), count(*) AS near_points, count(DISTINCT c.mmsi) AS near_vessels
FROM (SELECT *, bucket_t + unnest([-1, 0, 1]) AS near_t FROM occupied) o JOIN space_time_cells c ON c.bucket_t = near_t
WHERE abs(c.bucket_x - o.bucket_x) <= 1 AND abs(c.bucket_y - o.bucket_y) <= 1
GROUP BY ALL
