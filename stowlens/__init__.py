"""stowlens: competitive price analytics for self-storage listings on Spark.

The package turns landed sitemaps and facility pages into unit offers, normalizes
free-text sizes, rates, amenities and promotions into one comparable schema, keeps
a run-by-run history in Parquet, and computes week-over-week changes, market
summaries, top movers and each company's premium over its local peers.

Every operator is a function from DataFrames to DataFrames; `stowlens.plans.queries`
binds them to the stored tables of one dataset folder.
"""

__all__ = ["schemas"]
