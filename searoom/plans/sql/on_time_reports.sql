SELECT * FROM ais_reports WHERE epoch(received_at) - epoch(ts) BETWEEN 0 AND 3600
