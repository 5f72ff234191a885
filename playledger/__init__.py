"""playledger: a Spark-native engine for one listener's play history.

It turns raw pages of play records, ranked charts and saved-library pages into
clean tables, merges them into a dimensional model (artist, track, hour, play
and chart tables) with explicit survivorship rules, audits the result, repairs
and consolidates older warehouse state, and answers listening questions.

Layout:

- ``functions``: column expressions (epochs, calendars, business keys, blanks).
- ``sources``: table readers, JSON page parsing, landing raw pages.
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, arrival
  order, merges, charts, quality checks, entity merging, repair, analytics).
- ``plans``: end-to-end jobs of ``(spark, data_dir)`` that read the input
  tables, run the operators and return a result DataFrame.
- ``streaming``: Structured Streaming versions of the incremental loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
