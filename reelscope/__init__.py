"""reelscope: film-catalogue and rating analytics as lazy Spark DataFrame plans.

The package reads a film catalogue (``movies``: movieId, title, genres) and a
fact table of scores (``ratings``: userId, movieId, rating, timestamp) from
CSV files or any DataFrame, and answers questions about them: which films are
rated best and most, how active users score each genre, which users rate
lowest, how genres rank and which genres appear together.  Every answer is a
parameterised DataFrame transformation built from Spark built-ins, so Catalyst
plans it and the work runs distributed on the cluster.

Layout:

* ``reelscope.functions`` - column expressions (exact means, label splitting,
  report formatting, CSV field checks).
* ``reelscope.operators`` - reusable relational steps (grouped statistics,
  thresholds, top-k, the film-to-genre bridge, genre pairs, sketches).
* ``reelscope.sources`` - typed CSV readers, table loading and the report sink.
* ``reelscope.plans`` - the metrics and the other catalogue queries.
* ``reelscope.streaming`` - incremental versions over arriving files.
* ``reelscope.jobs`` - one entry point per query over a folder of tables.
"""

from reelscope.plans.metrics import (
    METRICS,
    best_films,
    genre_combinations,
    genre_ratings,
    lowest_rating_users,
    most_rated_films,
    run_metrics,
    user_genre_ratings,
)

__all__ = [
    "METRICS",
    "best_films",
    "genre_combinations",
    "genre_ratings",
    "lowest_rating_users",
    "most_rated_films",
    "run_metrics",
    "user_genre_ratings",
]
