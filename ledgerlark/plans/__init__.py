"""The data flows, written as DataFrame plans.

Each module holds pure transformations (DataFrame in, DataFrame out) and jobs
that read the input tables of a data folder, run a flow and, for loads, write
its layer tables.
"""
