-- The scorecard's metrics. Bands are the boundaries on a number line and the colours between them.
SELECT *
FROM (
    VALUES
        (1, 'training', 'ctl', 'CTL', [0, 30, 50], 'GRYG', [-5, 0], 'RYG'),
        (2, 'training', 'tsb', 'TSB', [-20, -5, 10], 'RGYR', [0, 5], 'GYR'),
        (3, 'training', 'atl', 'ATL', [40, 70, 100], 'RYGR', [-5, 0, 5], 'RYGR'),
        (4, 'recovery', 'recovery_score', 'Recovery score', [0, 33, 66], 'GRYG', [-5, 0], 'RYG'),
        (5, 'recovery', 'sleep_score_performance', 'Sleep score', [0, 50, 75], 'GRYG', [-5, 0], 'RYG'),
        (6, 'recovery', 'average_stress_level', 'Stress', [0, 30, 50], 'RGYR', [0, 5], 'GYR'),
        (7, 'nutrition', 'weight', 'Weight', [0, 67, 69], 'RGYR', [0, 0.5], 'GYR'),
        (8, 'nutrition', 'calories_net', 'Net calories', [0, 150], 'GYR', [0, 50], 'GYR'),
        (9, 'nutrition', 'mean_glucose', 'Mean glucose', [0, 95, 100], 'RGYR', [0, 5], 'GYR')
) AS t (place, block, metric, title, value_limits, value_colours, trend_limits, trend_colours)
