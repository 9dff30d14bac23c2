SELECT * FROM refreshed.dashboard_daily
