SELECT * FROM nightly_refresh
