"""Properties on random small tables: Spark equals the reference SQL, results
ignore partitioning, and raising a threshold never adds rows."""

from decimal import Decimal

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from reelscope.plans import films, genres, reference_sql, users
from tests.conftest import make_movies, make_ratings, multiset, rows

LABELS = ["A", "B", "b", "", "(no genres listed)", " C"]

movie_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from(["x", "y", "Same"]),
        st.one_of(st.none(), st.lists(st.sampled_from(LABELS), min_size=1, max_size=4).map("|".join)),
    ),
    min_size=1, max_size=8,
)
rating_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(1, 8)),
        st.one_of(st.none(), st.sampled_from(["0.50", "1.00", "3.46", "5.00", "-7.00", "10.00"])),
        st.integers(0, 10),
    ),
    min_size=0, max_size=30,
)

SETTINGS = settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
)


def _duck(movies, ratings):
    con = duckdb.connect()
    con.register("movies", pa.table({
        "movieId": pa.array([m[0] for m in movies], pa.int64()),
        "title": [m[1] for m in movies], "genres": [m[2] for m in movies]}))
    con.register("ratings", pa.table({
        "userId": pa.array([r[0] for r in ratings], pa.int64()),
        "movieId": pa.array([r[1] for r in ratings], pa.int64()),
        "rating": pa.array([None if r[2] is None else Decimal(r[2]) for r in ratings], pa.decimal128(10, 2)),
        "timestamp": pa.array([r[3] for r in ratings], pa.int64())}))
    return con


@SETTINGS
@given(movie_rows, rating_rows)
def test_film_rankings_equal_reference_sql(spark, movies, ratings):
    m, r = make_movies(spark, movies), make_ratings(spark, ratings)
    con = _duck(movies, ratings)
    assert rows(films.most_rated_films(m, r, k=3)) == rows(
        con.sql(reference_sql("most_rated_films").replace("LIMIT 10", "LIMIT 3")).fetchall())
    assert rows(films.best_films(m, r, min_scores=2)) == rows(
        con.sql(reference_sql("best_films").replace(">= 5000", ">= 2")).fetchall())
    assert rows(users.lowest_rating_users(r, min_scores=1, k=3)) == rows(
        con.sql(reference_sql("lowest_rating_users").replace(">= 250", ">= 1").replace("LIMIT 10", "LIMIT 3")).fetchall())


@SETTINGS
@given(movie_rows, rating_rows)
def test_results_ignore_partitioning_and_thresholds_only_remove(spark, movies, ratings):
    m, r = make_movies(spark, movies), make_ratings(spark, ratings)
    spread = r.repartition(5)
    assert multiset(users.user_genre_means(m, r, 2)) == multiset(users.user_genre_means(m.repartition(3), spread, 2))
    assert rows(genres.genre_ratings(m, r)) == rows(genres.genre_ratings(m.repartition(3), spread))
    low = set(multiset(users.active_user_ratings(r, 1)))
    high = set(multiset(users.active_user_ratings(r, 3)))
    assert high <= low
    assert set(multiset(films.qualified_film_means(m, r, 3))) <= set(multiset(films.qualified_film_means(m, r, 1)))
