SELECT user_id, metric, date, week, value, value_text, description, unit
FROM overview_values
JOIN (
    VALUES
        ('sleep_score_performance', 'Sleep Performance Score', ''),
        ('recovery_score', 'Recovery Score', ''),
        ('wake_up_glucose', 'Fasting Glucose', 'mg/dL'),
        ('body_fat', 'Body Fat Percentage', '%'),
        ('ctl', 'Chronic Training Load', ''),
        ('predicted_marathon', 'Predicted Marathon Time', '')
) AS cards (metric, description, unit) USING (metric)
WHERE value IS NOT NULL
