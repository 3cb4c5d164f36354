SELECT * EXCLUDE (window_end, start_time)
FROM arrival_windows
