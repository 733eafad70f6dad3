"""Label splitting, the bridge and genre pairs on edge cases."""

from reelscope.operators import genres as bridge
from reelscope.plans import genres
from tests.conftest import make_movies, make_ratings, multiset


def test_labels_are_kept_exactly_as_written(spark):
    movies = make_movies(
        spark,
        [
            (1, "a", "Horror|Romance|Horror"),
            (2, "b", "A||B"),
            (3, "c", "A|"),
            (4, "d", ""),
            (5, "e", None),
            (6, "f", "drama| Drama"),
        ],
    )
    assert multiset(bridge.movie_genres(movies)) == multiset(
        [
            (1, "Horror"), (1, "Romance"), (1, "Horror"),
            (2, "A"), (2, ""), (2, "B"),
            (3, "A"), (3, ""),
            (4, ""),
            (6, "drama"), (6, " Drama"),
        ]
    )


def test_repeated_labels_multiply_pairs_and_never_pair_with_themselves(spark):
    movies = make_movies(spark, [(1, "x", "A|A|B"), (2, "y", "B|C"), (2, "y2", "C")])
    got = multiset(genres.genre_pair_counts(movies))
    assert got == multiset(
        [("A", "B", 2), ("B", "A", 2), ("B", "C", 2), ("C", "B", 2)]
    )


def test_pair_counts_are_symmetric(spark, golden):
    movies, _ = golden
    pairs = {(g, p): n for g, p, n in multiset(genres.genre_pair_counts(movies))}
    assert pairs and all(pairs[(p, g)] == n for (g, p), n in pairs.items())
    assert all(g != p for g, p in pairs)


def test_repeated_catalogue_rows_count_once_per_row(spark):
    movies = make_movies(spark, [(1, "x", "A|B"), (1, "x", "A|B"), (2, "z", "A")])
    ratings = make_ratings(spark, [(1, 1, "4.0", 1), (2, 2, "2.0", 2), (3, None, "5.0", 3)])
    assert multiset(genres.genre_rating_counts(ratings, movies)) == multiset(
        [("A", 3, 3), ("B", 2, 2)]
    )
    assert multiset(genres.genre_film_counts(movies)) == multiset([("A", 3), ("B", 2)])
    assert multiset(genres.genre_user_counts(ratings, movies)) == multiset(
        [("A", 2), ("B", 1)]
    )
    # film 1 is listed twice, so each of its ratings counts twice per label
    assert multiset(genres.genre_ratings(movies, ratings)) == multiset(
        [("3.333333", "A"), ("4.000000", "B")]
    )
