"""The jobs.

A job takes a session and a data folder and returns a DataFrame. Jobs that write also take an
``output`` folder. Where a job's result can be stated exactly, a ``<job>.sql`` file beside it says
the same in DuckDB's dialect, and the tests compare the two.
"""
