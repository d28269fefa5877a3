SELECT request_id, mmsi, ts, latitude, longitude, sog, cog, (epoch(ts) - epoch(event_ts))::BIGINT AS offset_seconds
FROM track_requests JOIN track_fixes USING (mmsi)
WHERE abs(offset_seconds) <= coalesce(window_minutes, 10) * 60::BIGINT
