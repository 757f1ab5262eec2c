"""Column expressions shared by all reports.

Arguments are column names or SQL fragments. All expressions use only built-in Spark functions and
are independent of the session time zone and ANSI mode.
"""
