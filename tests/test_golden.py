"""The six metrics on the golden fixture, values and row order included."""

from reelscope.plans import films, genres, users
from tests.conftest import rows


def test_best_films_joins_before_the_limit(golden):
    movies, ratings = golden
    got = rows(films.best_films(movies, ratings, min_scores=2, k=3))
    assert got == [
        ("4.500000", "Alpha (1995)"),
        ("4.500000", "Harbor, The (1999)"),
        ("2.750000", "Alpha (1995)"),
    ]


def test_most_rated_films_limits_before_the_join(golden):
    movies, ratings = golden
    assert rows(films.most_rated_films(movies, ratings, k=3)) == [
        (3, "Été (2003)"),
        (2, "Alpha (1995)"),
    ]


def test_user_genre_ratings_counts_rows_and_cuts_rows(golden):
    movies, ratings = golden
    got = rows(users.user_genre_ratings(movies, ratings, min_rows=3, k=9))
    assert got == [
        (1, "4.500000", "Action"),
        (1, "4.500000", "Comedy"),
        (1, "3.500000", "Drama"),
        (2, "1.000000", "(no genres listed)"),
        (2, "4.500000", "Action"),
        (2, "4.500000", "Comedy"),
        (2, "5.000000", "Drama"),
        (3, None, "(no genres listed)"),
        (3, "2.000000", "Drama"),
    ]


def test_lowest_rating_users_counts_scores_and_unknown_films(golden):
    _, ratings = golden
    assert rows(users.lowest_rating_users(ratings, min_scores=3, k=2)) == [
        (4, 3, "2.333333"),
        (2, 4, "3.750000"),
    ]


def test_genre_ratings_is_a_mean_of_ratings(golden):
    movies, ratings = golden
    assert rows(genres.genre_ratings(movies, ratings)) == [
        ("4.500000", "Action"),
        ("3.916667", "Comedy"),
        ("3.200000", "Drama"),
        ("1.000000", "(no genres listed)"),
    ]


def test_genre_combinations_counts_unrated_films_and_breaks_ties(golden):
    movies, ratings = golden
    assert rows(genres.genre_combinations(movies, ratings)) == [
        (2, "Action", "Comedy"),
        (2, "Comedy", "Action"),
        (1, "Drama", "Action"),
        (1, "Horror", "Action"),
    ]


def test_empty_inputs_give_empty_results_with_schema(spark, golden):
    movies, ratings = golden
    none = ratings.where("false")
    result = films.best_films(movies, none)
    assert result.count() == 0
    assert result.columns == ["average_score", "title"]
    assert rows(genres.genre_ratings(movies.where("false"), ratings)) == []


def test_first_rows_skip_active_users_without_labelled_ratings(spark):
    from tests.conftest import make_movies, make_ratings

    # made-up rows: users 1 and 2 are active but rate only unknown or unlabelled films
    movies = make_movies(spark, [(10, "a", None), (11, "b", "X|Y"), (12, "c", "Z")])
    ratings = make_ratings(spark, [
        (1, 99, "4.0", 1), (1, 98, "3.0", 2),
        (2, 10, "5.0", 3), (2, 10, "1.0", 4),
        (3, 11, "2.0", 5), (3, 12, None, 6),
        (4, 11, "4.0", 7), (4, 12, "3.5", 8),
        (None, 11, "1.0", 9), (None, 12, "1.0", 10),
    ])
    assert rows(users.user_genre_ratings(movies, ratings, min_rows=2, k=4)) == [
        (3, "2.000000", "X"), (3, "2.000000", "Y"), (3, None, "Z"), (4, "4.000000", "X"),
    ]
    assert rows(users.user_genre_ratings(movies, ratings, min_rows=2, k=None)) == [
        (3, "2.000000", "X"), (3, "2.000000", "Y"), (3, None, "Z"),
        (4, "4.000000", "X"), (4, "4.000000", "Y"), (4, "3.500000", "Z"),
    ]
    assert rows(users.user_genre_ratings(movies, ratings.where("userId < 3"), min_rows=2)) == []
