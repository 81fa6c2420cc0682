"""Domain plans: functions from DataFrames to DataFrames, with no writes."""
