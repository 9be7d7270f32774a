"""Reusable DataFrame operators.  Each takes DataFrames and column names and
returns a lazy DataFrame; none collects table data to the driver."""
