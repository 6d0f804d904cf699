"""Statistical and ML models: volume forecasts, flag risk, peer groups, level shifts, day effects and release impact."""
