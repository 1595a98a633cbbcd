-- Calendar ticks numbered by time.
SELECT CAST(row_number() OVER (ORDER BY ts) AS INTEGER) AS timestamp_idx, ts AS "timestamp"
FROM (SELECT make_timestamp(year, month, day, hour, minute, second) AS ts FROM tick_calendar)
