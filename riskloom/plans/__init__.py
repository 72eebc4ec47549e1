"""The batch jobs. Each query takes a session and the folder that holds the input tables.

A module named ``*_sql`` states its neighbour's results in DuckDB SQL, as a check on them.
"""
