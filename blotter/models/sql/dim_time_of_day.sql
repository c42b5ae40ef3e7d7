SELECT
    strftime(moment, '%H%M')::INTEGER AS time_key,
    hour(moment)::INTEGER AS hour_24,
    minute(moment)::INTEGER AS minute,
    strftime(moment, '%H:%M') AS time_label,
    strftime(moment, '%I')::INTEGER AS hour_12,
    strftime(moment, '%p') AS am_pm,
    ['LATE NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][hour(moment) // 6 + 1] AS day_part,
    moment::TIME = TIME '00:00:00' AS is_midnight_default
FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2000-01-02', INTERVAL 1 MINUTE) AS one_day(moment)
