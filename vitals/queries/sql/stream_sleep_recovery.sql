SELECT * FROM sleep_recovery
