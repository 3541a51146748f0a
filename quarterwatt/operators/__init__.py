"""Generic time-series operators for DataFrames, independent of market and weather logic."""
