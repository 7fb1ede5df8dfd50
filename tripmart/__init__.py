"""tripmart: a layered yellow-taxi trip warehouse built on Spark DataFrames.

Raw CSV deliveries are typed and cleaned into a date-partitioned detail layer,
aggregated per pickup zone and day, copied into a summary text table and turned
into dashboard reports. Every step is a DataFrame transformation, so Catalyst
plans the scans, filters and shuffles and the same code runs on a laptop or a
large cluster.
"""

__version__ = "0.1.0"
