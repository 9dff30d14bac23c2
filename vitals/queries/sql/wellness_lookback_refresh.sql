SELECT w.*, loaded_run FROM refreshed.wellness_daily w JOIN wellness_observed_lookback USING (user_id, date)
