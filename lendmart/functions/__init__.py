"""Column expressions that use only Spark built-in functions and work with ANSI mode on or off.

Each takes column names and builds a single SQL expression, which keeps plan construction fast
for wide tables.
"""
