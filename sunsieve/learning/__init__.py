"""Models trained on history and readings: expected power, forecasts, faults and outliers."""
