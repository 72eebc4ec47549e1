"""Models fitted on the features. Spark aggregates the rows; only parameters reach the driver."""
