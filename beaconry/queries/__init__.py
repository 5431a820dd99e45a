"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each runs the production jobs over the full input, using an isolated store in the shared scratch
space. To persist a store between runs, use :mod:`beaconry.plans` or the command line instead.

Most queries have an accompanying ``.sql`` file with a reference implementation in DuckDB SQL,
which is not designed to scale. The tests compare the two results.
"""
