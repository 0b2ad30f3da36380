"""The jobs, one package per subject.

In each package, ``queries`` holds the entry points that take a session and the folder of raw tables, and
``sql`` states the same results in DuckDB's SQL for the tests to compare with.
"""
