"""Analysis and forecasting of many monthly time series in parallel."""
