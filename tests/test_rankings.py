"""Film rankings on hand-worked rows: direction, ties, repeated films and labels."""

from reelscope.plans import films
from tests.conftest import make_movies, make_ratings, rows

# Made up for the tests: film 3 is listed twice, film 4 repeats a label.
MOVIES = [
    (1, "One", "A|B"), (2, "Two", "A"), (3, "Three", "A"), (3, "Three again", "A"),
    (4, "Four", "B|B"), (5, "Five", "A"), (6, "Six", "A|B"),
]
SCORES = {1: ["5", "3"], 2: ["4", "4"], 3: ["1", "2"], 4: ["5", "5"], 5: ["3", "3"], 6: ["5"]}
RATINGS = [(u, m, s, 0) for m, scores in SCORES.items() for u, s in enumerate(scores)]


def _tables(spark):
    return make_movies(spark, MOVIES), make_ratings(spark, RATINGS)


def _titles(df):
    return [r["title"] for r in df.collect()]


def test_worst_films_come_lowest_mean_first(spark):
    movies, ratings = _tables(spark)
    assert _titles(films.worst_films(movies, ratings, min_scores=2, k=4)) == ["Three", "Three again", "Five", "One"]


def test_best_films_come_highest_mean_first_with_ties_by_id(spark):
    movies, ratings = _tables(spark)
    assert _titles(films.best_films(movies, ratings, min_scores=2, k=4)) == ["Four", "One", "Two", "Five"]


def test_qualified_film_means_lists_every_film_with_enough_scores(spark):
    movies, ratings = _tables(spark)
    found = films.qualified_film_means(movies, ratings, min_scores=2)
    assert sorted(_titles(found)) == ["Five", "Four", "One", "Three", "Three again", "Two"]


def test_best_films_by_genre_keeps_k_films_of_each_genre(spark):
    movies, ratings = _tables(spark)
    found = films.best_films_by_genre(movies, ratings, min_scores=2, k=2).collect()
    assert sorted({(r["genre"], r["title"]) for r in found}) == [("A", "One"), ("A", "Two"), ("B", "Four"), ("B", "One")]
