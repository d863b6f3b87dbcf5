"""Models trained on the bars. Spark scans all rows; only aggregates and parameters are collected to the driver."""
