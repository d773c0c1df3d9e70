"""Jobs that fit models to log data."""
