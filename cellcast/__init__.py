"""cellcast: spatio-temporal demand features and forecasting on Spark.

Observations are geohash-tagged, clock-stamped demand readings.  The package
turns them into model features (cell coordinates, cyclical time, cleaned and
encoded categories, imputed values, target statistics, lags and rolling
means), trains cross-validated tree ensembles with Spark MLlib, and writes
checked, template-ordered forecasts.  Everything is a DataFrame operator so
Catalyst plans the work; nothing is collected beyond bounded vocabularies and
scalars.
"""

__version__ = "0.1.0"
