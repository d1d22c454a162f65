"""Sales jobs, organized by subject area.

In each package, the transformation modules take and return DataFrames, ``queries`` runs them on a directory
of tables, and the ``.sql`` files provide independent reference implementations for the tests.
"""
