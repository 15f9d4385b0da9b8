"""Spark-native preparation of railway delay-history and daily weather data.

The package turns landed delay-history pages, weather archive responses, train
catalogues, a station gazetteer and files left by an earlier single-machine run
into analysis tables: station summaries, one long delay table, daily weather,
and counts of what was saved, skipped or rejected.  Every step is a DataFrame
transformation built from Spark's own expressions, so one plan serves a handful
of trains or a whole network.
"""

__all__ = ["session"]
