"""Monthly revenue series, rolling forecast band, anomaly flags and fitted forecasts."""
