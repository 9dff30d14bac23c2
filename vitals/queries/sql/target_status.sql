SELECT user_id, date, metric, value,
    CASE
        WHEN better * value >= better * success THEN 'success'
        WHEN better * value >= better * warning THEN 'warning'
        ELSE 'danger'
    END AS status
FROM dashboard_daily UNPIVOT (
    value FOR metric IN (sleep_score_performance, recovery_score, wake_up_glucose, body_fat, ctl, predicted_marathon)
)
JOIN (
    VALUES
        ('sleep_score_performance', 1, 80, 60), ('recovery_score', 1, 70, 50), ('ctl', 1, 80, 60),
        ('wake_up_glucose', -1, 90, 100), ('body_fat', -1, 15, 20), ('predicted_marathon', -1, 12600, 14400)
) AS targets (metric, better, success, warning) USING (metric)
WHERE value <> 0
