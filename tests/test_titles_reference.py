"""Title-record queries against plain-Python versions of their rules, over the parsed records."""

import math
import re
from collections import Counter, defaultdict

import pytest

from quarry.plans import titles

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, base):
    return {(r.page_id, r.card_no): r.asDict() for r in titles.movie_records(spark, base).collect()}


def _genres(genre):
    if genre is None:
        return None
    return [p.strip() for p in genre.split(",") if p.strip()]


def _rating(rating):
    v = rating.strip() if rating is not None else None
    return float(v) if v is not None and DECIMAL.fullmatch(v) else None


def test_genres_split(spark, base, records):
    got = {(r.page_id, r.card_no): (r.rating, r.rating_value, r.genre, r.genres)
           for r in titles.movie_genres_split(spark, base).collect()}
    expected = {k: (r["rating"], _rating(r["rating"]), r["genre"], _genres(r["genre"])) for k, r in records.items()}
    assert got == expected


def test_name_and_genre_filters(spark, base, records):
    pattern = re.compile(r"\s*the\s", re.IGNORECASE)
    expected = {k: r["name"] for k, r in records.items() if r["name"] is not None and pattern.match(r["name"])}
    got = {(r.page_id, r.card_no): r.name for r in titles.movie_name_regex(spark, base).collect()}
    assert got == expected
    expected = {k: _genres(r["genre"]) for k, r in records.items()
                if r["genre"] is not None and "Drama" in _genres(r["genre"]) and len(_genres(r["genre"])) >= 2}
    got = {(r.page_id, r.card_no): r.genres for r in titles.movie_genre_contains(spark, base).collect()}
    assert got == expected


def test_genre_rating_stats(spark, base, records):
    titles_n, ratings, votes = Counter(), defaultdict(list), Counter()
    for r in records.values():
        for g in set(_genres(r["genre"]) or []):
            titles_n[g] += 1
            if _rating(r["rating"]) is not None:
                ratings[g].append(_rating(r["rating"]))
            votes[g] += r["vote_count"] or 0
    got = {r.genre: r for r in titles.genre_rating_stats(spark, base).collect()}
    assert set(got) == set(titles_n)
    for g, r in got.items():
        assert r.titles == titles_n[g] and r.total_votes == votes[g]
        if ratings[g]:
            assert math.isclose(r.avg_rating, sum(ratings[g]) / len(ratings[g]), rel_tol=1e-9)
            assert r.max_rating == max(ratings[g])
        else:
            assert r.avg_rating is None and r.max_rating is None


def test_sort_page(spark, base, records):
    order = sorted(records.items(), key=lambda kv: (kv[1]["vote_count"] is None, -(kv[1]["vote_count"] or 0), kv[0]))
    expected = [(21 + i, k[0], k[1], r["name"], r["vote_count"]) for i, (k, r) in enumerate(order[20:30])]
    got = sorted((r.pos, r.page_id, r.card_no, r.name, r.vote_count) for r in titles.movie_sort_page(spark, base).collect())
    assert got == expected


def test_facet_counts(spark, base, records):
    expected = Counter()
    for r in records.values():
        if r["release_year"] is not None:
            expected[("decade", str(r["release_year"] - r["release_year"] % 10))] += 1
        rv = _rating(r["rating"])
        if rv is not None:
            expected[("rating_band", str(math.floor(rv)))] += 1
        d = r["duration_in_min"]
        if d is not None:
            expected[("runtime_band", "short" if d < 90 else "medium" if d < 150 else "long")] += 1
    got = {(r.facet, r.value): r.titles for r in titles.movie_facet_counts(spark, base).collect()}
    assert got == dict(expected)


def test_catalogue_ids_are_unique_and_stable(spark, base):
    first = {(r.seed_url, r.position): r._id for r in titles.movie_catalog(spark, base).collect()}
    again = {(r.seed_url, r.position): r._id for r in titles.movie_catalog(spark, base).collect()}
    assert first == again and len(set(first.values())) == len(first)
