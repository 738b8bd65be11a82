"""DataFrame operators of the three forecasting workloads."""
