"""Named analyses over the domain tables, written as DataFrame plans.

Each function takes DataFrames and returns a DataFrame; reading the tables and writing the
results is left to ``cohortflow.jobs``. Where a result can be stated in SQL, the module
also carries that SQL (for DuckDB over views named after the raw tables) as a constant, used
by the tests as an independent statement of the same result.
"""
