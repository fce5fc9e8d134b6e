"""Models on Spark: sales forecast, customer segmentation and lifetime value.

Feature tables are built with DataFrame aggregations; only fitted parameters
and column statistics (a few numbers per feature) reach the driver.
"""
