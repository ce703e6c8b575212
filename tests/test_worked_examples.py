"""Check queries on small synthetic datasets against hand-calculated results."""

import math

import pytest
from reelrank.queries import lookups, models, search
from reelrank.sources import tables
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import assert_rows_equal, from_epoch, collect_sorted


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes the named tables, leaves all others empty, and returns the data directory."""
    return lambda **rows_by_table: str(
        write_tables(
            tmp_path,
            {
                table: rows_by_table.get(table.name, [])
                for table in generate_edge_case_rows()
            },
        )
    )


def request_row(
    request_id, endpoint, username=None, mid=None, num=None, ui_score=None, arg=None
) -> tuple:
    return request_id, from_epoch(0), endpoint, username, mid, num, ui_score, arg


def movie_row(mid, name=None, descri=None, genres=None) -> tuple:
    return mid, name, descri, None, None, None, None, genres


def bm25(tf, dl, avgdl, df, n) -> float:
    return (
        math.log(1 + (n - df + 0.5) / (df + 0.5))
        * tf
        * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
    )


def test_rating_lookup_skips_invalid_requests(spark, given):
    requests = [
        request_row(1, "rate", "ann", 5, ui_score=8.0),
        request_row(2, "rate", "ann", 5),
        request_row(3, "remove_rating", "ann", 5),
    ]
    data_dir = given(
        accounts=[("ann", 7, False, from_epoch(0))],
        ratings=[(7, 5, 2.0, 10), (7, 5, 1.0, 20)],
        api_requests=[
            *requests,
            request_row(4, "rate", "bob", 5, ui_score=8.0),
            request_row(5, "rate", "ann", 6, ui_score=8.0),
        ],
    )
    assert collect_sorted(lookups.rating_lookup(spark, data_dir)) == [
        (1, 7, 5, 1.0, from_epoch(10)),
        (3, 7, 5, 1.0, from_epoch(10)),
    ]


def test_duplicate_user_id_resolves_to_first_registered_account(spark, given):
    accounts = [
        ("a", 7, True, from_epoch(2)),
        ("c", 7, True, from_epoch(1)),
        ("b", 7, False, from_epoch(1), []),
        ("d", 9, True, from_epoch(0)),
    ]
    data_dir = given(
        accounts=accounts,
        ratings=[(7, 1, 2.0, 0)] * 2,
        rating_events=[(1, -8, 1, 2.0, from_epoch(0))],
    )
    expected = [(-8, 0, None, None, None, None), (7, 3, "b", False, from_epoch(1), [])]
    assert collect_sorted(lookups.account_lookup_by_id(spark, data_dir)) == expected


def test_search_cards_include_bm25_scores_and_mean_ratings(spark, given):
    data_dir = given(
        movies=[
            movie_row(1, "Sea, sea king", "", "Drama"),
            movie_row(2, "Sea", None, "Drama|War"),
            movie_row(3, "Dry land"),
        ],
        ratings=[(1, 1, 2.0, 0), (2, 1, 5.0, 0)],
        api_requests=[
            request_row(1, "search", arg="SEA king"),
            request_row(2, "genres", arg="wars"),
            request_row(3, "search", arg=""),
        ],
    )
    cards_df = search.search_result_cards(spark, data_dir).select(
        "request_id", "rank", "mid", "score", "descri", "avg_score"
    )
    expected = [
        (1, 1, 1, bm25(2, 3, 2, df=2, n=3) + bm25(1, 3, 2, df=1, n=3), "", 3.5),
        (1, 2, 2, bm25(1, 1, 2, df=2, n=3), None, 0.0),
        (2, 1, 2, bm25(1, 2, 1.5, df=1, n=2) * (1 - 1 / 3), None, 0.0),
    ]
    assert_rows_equal(collect_sorted(cards_df), expected)


def test_more_like_this_requires_min_term_and_document_frequency(spark, given):
    texts = ["sea sea war war", "sea war", "sea", "sea x y", "sea x", "war war", "war"]
    data_dir = given(
        movies=[movie_row(mid, descri=text) for mid, text in enumerate(texts, 1)]
    )
    doc_lengths = {3: 1, 2: 2, 5: 2, 4: 3}
    expected = [
        (1, rank, mid, bm25(1, dl, 15 / 7, df=5, n=7))
        for rank, (mid, dl) in enumerate(doc_lengths.items(), 1)
    ]
    assert_rows_equal(collect_sorted(search.more_like_this(spark, data_dir)), expected)


def test_hit_rates_count_new_likes_of_known_users(spark, given):
    events = [
        (7, 1, 5.0),
        (7, 2, 4.0),
        (7, 3, 3.5),
        (7, 4, 5.0),
        (7, 4, 3.0),
        (8, 4, 5.0),
        (9, 2, 5.0),
    ]
    data_dir = given(
        user_factors=[(7, [1.0]), (8, [-1.0])],
        movie_factors=[(1, [3.0]), (2, [2.0]), (3, [-1.0]), (4, [1.0])],
        ratings=[(7, 1, 2.0, 0), (9, 3, 2.0, 0), (9, 4, 2.0, 0)],
        rating_events=[
            (seq, *event, from_epoch(0)) for seq, event in enumerate(events)
        ],
    )
    expected = [("model", 2, 3, 1, 0.5, 1 / 3), ("popular", 2, 3, 2, 1.0, 2 / 3)]
    assert_rows_equal(
        collect_sorted(models.recommendation_hit_rate(spark, data_dir)), expected
    )


@pytest.fixture
def deep_catalogue(given):
    """Write 60 dramas with collinear factor vectors, and requests with widely varying result limits."""
    user_limits = [("ann", 50), ("bob", 50), ("cy", 3), ("nobody", 2**31 - 1)]
    requests = [
        (endpoint, username, None, limit)
        for endpoint in ("wish", "guess")
        for username, limit in user_limits
    ]
    requests += [
        ("same", None, 1, 2**31 - 1),
        ("same", None, 2, 4),
        ("same", None, 2, 2),
        ("same", None, 3, 0),
    ]
    return given(
        accounts=[
            ("ann", 1, False, from_epoch(0)),
            ("bob", 2, False, from_epoch(0), ["Drama"]),
            ("cy", 3, False, from_epoch(0)),
        ],
        movies=[movie_row(mid, genres="Drama") for mid in range(60)],
        ratings=[(9, mid, 3.0, 0) for mid in range(60)]
        + [(1, 1, 3.0, 0), (3, 2, 3.0, 0)],
        user_factors=[(1, [1.0]), (3, [1.0]), (9, [1.0])],
        movie_factors=[(mid, [mid + 1.0]) for mid in range(60)],
        api_requests=[
            request_row(request_id, *args) for request_id, args in enumerate(requests)
        ],
    )
