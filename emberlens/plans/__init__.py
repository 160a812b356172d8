"""Jobs over the employee tables: each takes a session and the folder holding
the tables and returns a DataFrame; jobs with outputs also write them.

Reference SQL beside a job states, for DuckDB over the same tables, what the
job returns; the tests compare the two.
"""
