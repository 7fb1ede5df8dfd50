"""DataFrame-to-DataFrame operators of the warehouse: cleaning, aggregation,
data-quality profiles and dashboard reports."""
