"""Every query with reference SQL equals it, on the small and the odd tables."""

import pytest

from reelscope import jobs
from reelscope.plans import reference_sql, reference_sql_names
from tests.conftest import duck_for, multiset, rows, table_dirs

ORDERED = {
    "best_films", "worst_films", "most_rated_films", "user_genre_ratings",
    "lowest_rating_users", "genre_ratings", "genre_combinations",
    "qualified_film_means", "qualified_user_means", "most_active_users", "genre_ratings_by_year",
}


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_equals_reference_sql(spark, data_dir, name):
    for folder in table_dirs(data_dir):
        got = getattr(jobs, name)(spark, folder).collect()
        expected = duck_for(folder).sql(reference_sql(name)).fetchall()
        assert multiset(got) == multiset(expected), folder
        if name in ORDERED:
            assert rows(got) == rows(expected), folder


def test_lower_thresholds_are_exercised(spark, data_dir):
    """With a threshold the small tables reach, the film rankings are not trivial."""
    from reelscope.plans import films
    from reelscope.sources.tables import load_movies, load_ratings

    for folder in table_dirs(data_dir):
        movies, ratings = load_movies(spark, folder), load_ratings(spark, folder)
        sql = reference_sql("best_films").replace(">= 5000", ">= 50")
        got = films.best_films(movies, ratings, min_scores=50)
        assert rows(got) == rows(duck_for(folder).sql(sql).fetchall())
        assert len(rows(got)) == 10
