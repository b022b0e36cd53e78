"""Operators: functions from DataFrames to a DataFrame.

They never read, write, collect or start a query; the plans in
``reelpulse.plans`` wire them to tables and files.
"""
