"""rentwise: a Spark-native rental-listings analytics library.

It turns saved listing pages into a raw listings table, cleans and audits the
listings, measures the distance to the nearest metro station, profiles and tiers
localities, answers market questions with joins, aggregates and windows, and fits
a cross-validated linear rent model that prices every listing against a fair
rent.  Every step is a DataFrame -> DataFrame function that runs on Spark.
"""

__all__ = ["config"]
