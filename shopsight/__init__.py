"""shopsight: retail sales analytics on Apache Spark.

Loads customer, product and purchase tables (or uploaded CSV exports with
aliased headers), standardises and cleans them, and computes sales KPIs,
calendar-period reports, inventory aging, a sales forecast, RFM customer
segmentation and customer lifetime value. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions so
that Catalyst can prune, push down and plan it for cluster-scale data.
"""

__version__ = "0.1.0"
