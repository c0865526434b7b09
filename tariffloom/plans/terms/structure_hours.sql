-- The same against the hours of their timebands. An hour that is covered twice appears twice.
SELECT * FROM structure_days JOIN timeband_times USING (version_flag, timeband)
