"""Pruned term matching, fuzzy matching and genre similarity equal their brute-force versions."""

import itertools
import random

import pytest
from reelrank.queries import models
from reelrank.runtime import materialise
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted


def sparse_vectors(rng, count, max_terms):
    """Generate sparse vectors with a skewed term distribution and frequently tied weights."""
    return {
        key: {
            f"t{int(rng.paretovariate(0.6))}": rng.choice(
                [0.5, 1.0, rng.uniform(0.01, 3)]
            )
            for _ in range(rng.randint(1, max_terms))
        }
        for key in range(count)
    }


def one_term_tables(spark, n_queries, weight_expr):
    queries = spark.range(n_queries).selectExpr(
        "id AS query", "'a' AS term", "1 + id / 7 AS boost", "1 AS min_terms"
    )
    postings = spark.range(2000).selectExpr(
        "id AS mid", "'a' AS term", "2000 AS df", f"{weight_expr} AS weight"
    )
    return queries, materialise(postings)


@pytest.mark.parametrize("data_set", ["sample_dir", "awkward_dir"])
def test_hashed_tfidf_and_content_recommendations_match_brute_force(
    request, spark, data_set
):
    data_dir = request.getfixturevalue(data_set)
    vectors = brute_force.hashed_genre_weights(
        brute_force.table_rows(data_dir, "movies", "mid", "genres")
    )
    weights = [
        (mid, slot, value)
        for mid, vector in vectors.items()
        for slot, value in enumerate(vector)
        if value
    ]
    assert_rows_equal(
        collect_sorted(
            models.genre_hashed_tfidf(spark, str(data_dir)), "mid", "slot", "weight"
        ),
        weights,
    )
    assert_rows_equal(
        collect_sorted(models.content_recommender_job(spark, str(data_dir))),
        brute_force.neighbours(vectors, 20),
    )
