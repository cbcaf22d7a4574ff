"""DataFrame operators: functions from DataFrames to DataFrames.

Operators hold the data work of the jobs (joins, aggregations, windows) and
take their thresholds and labels as arguments; reading and storing happen in
``ridewx.sources`` and ``ridewx.plans``.
"""
