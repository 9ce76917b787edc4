"""Statistical models fitted with Spark aggregations over the full dataset."""
