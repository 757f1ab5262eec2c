"""Report definitions.

Each report has two functions: a DataFrame transformation that holds the logic and parameters,
and a ``(spark, data_dir)`` entry point that runs it on a warehouse directory.
The ``.sql`` file of the same name is an independent reference implementation used by the tests.
"""
