"""Pipeline steps, each a function that transforms DataFrames into a DataFrame."""
