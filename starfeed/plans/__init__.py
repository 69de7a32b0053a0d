"""Report and feed query plans: functions from DataFrames to a DataFrame."""
