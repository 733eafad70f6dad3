"""The merged catalogue against pairwise comparison of all titles."""

import random
from collections import Counter

from reelscope.plans.catalogue import compared_name, merged_catalogue
from reelscope.sources.tables import load_movies
from tests.conftest import make_movies, multiset, table_dirs

# Made-up rows: spellings, articles, accents, one letter more, less or another, sequels.
MOVIES = [
    (1, "Café, The (1999)", "drama| Drama|Comedy"), (2, "THE CAFE (1999)", "Drama"), (3, "The Cafe", None), (3, "the café ", ""),
    (4, "Long Harbour (1990)", "Action"), (5, "Long Harbor (1990)", "Action||(no genres listed)"), (6, "Long Harbar (1990)", None),
    (7, "Long Xarbar (1990)", "action"), (8, "Long Harbor (1991)", "A"), (9, "Garden Party 2 (1990)", "A"), (10, "Garden Party 3 (1990)", "B"),
    (11, "Bat", None), (12, "Cat", None), (13, "?!", None), (14, "...", None), (15, "Elsewhere, Again (2001)", None), (4, "Other (1950)", "X"),
    (16, "xGarden Gates (1980)", None), (17, "Garden Gatesy (1980)", None), (18, "Other (1950)", "x"),
]


def one_letter_apart(a, b):
    if min(len(a), len(b)) < 10 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        apart = [(x, y) for x, y in zip(a, b) if x != y]
        return len(apart) == 1 and all(c.isalpha() for c in apart[0])
    a, b = sorted((a, b), key=len)
    return any(b[i].isalpha() and b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_pairs(movies):
    films = {m: m for m, _, _ in movies}
    names = [(m, *compared_name(title)) for m, title, _ in movies]
    links = [
        (m, n) for m, a, year in names for n, b, other in names if year == other and a and (a == b or one_letter_apart(a, b))
    ]
    for _ in films:
        for m, n in links:
            films[m] = films[n] = min(films[m], films[n])
    first = lambda values: min(Counter(values).items(), key=lambda c: (-c[1], c[0]))[0]
    labels = [(films[m], label.strip(" ")) for m, _, genres in movies for label in (genres or "").split("|")]
    labels = [(f, label) for f, label in labels if label.lower() not in ("", "(no genres listed)")]
    found = []
    for m, film in films.items():
        own = {label.lower() for f, label in labels if f == film}
        spelled = sorted(first([label for _, label in labels if label.lower() == genre]) for genre in own)
        found.append((m, film, first([t for n, t, _ in movies if films[n] == film]), "|".join(spelled) or None))
    return found


def test_made_up_titles(spark, tmp_path):
    data = MOVIES * 2 + [(None, "Café, The (1999)", "Z")]
    random.Random(1).shuffle(data)
    found = merged_catalogue(make_movies(spark, data), str(tmp_path / "clean"))
    assert multiset(found) == multiset(by_pairs([m for m in data if m[0]]))
    films = {r.movieId: r.film_id for r in found.collect()}
    assert [films[m] for m in (2, 3, 5, 6, 7, 8, 10, 12, 14, 17, 18)] == [1, 3, 4, 4, 4, 8, 10, 12, 14, 17, 4]
    clean = spark.read.parquet(str(tmp_path / "clean")).collect()
    assert sorted(r.film_id for r in clean) == sorted(set(films.values()))


def test_the_tables(spark, data_dir, tmp_path):
    for place, folder in enumerate(table_dirs(data_dir)):
        movies = load_movies(spark, folder)
        found = merged_catalogue(movies, str(tmp_path / str(place)))
        assert multiset(found) == multiset(by_pairs([tuple(r) for r in movies.collect()]))
    assert merged_catalogue(movies.limit(0), str(tmp_path / "none")).count() == 0
