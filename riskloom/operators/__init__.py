"""Generic DataFrame operators, parameterised by column name and independent of credit data."""
