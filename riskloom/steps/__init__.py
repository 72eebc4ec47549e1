"""The single steps of the two feature jobs, each as a query over the input tables.

Use them to see what a step does to real data, or as worked examples of the operators. A module
named ``*_sql`` states its neighbour's results in DuckDB SQL, as a check on them.
"""
