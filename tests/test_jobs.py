"""Tests for batch job outputs, idempotency and failure recovery."""

import numpy as np
import pytest

from reelrank.operators.als import ALSParams
from reelrank.operators.ranking import unnest
from reelrank.plans import models, search, upkeep
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import as_vectors, table_rows
from tests.support import (
    assert_rows_equal,
    from_epoch,
    failing_to_write,
    collect_sorted,
)

STATISTICS_TABLES = (
    tables.RATING_COUNTS,
    tables.MONTHLY_COUNTS,
    tables.AVERAGES,
    tables.GENRE_LISTS,
)
INDEX_TABLES = (
    tables.SEARCH_DOCUMENTS,
    tables.POSTINGS,
    tables.TERM_STATISTICS,
    tables.FIELD_STATISTICS,
)


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), str(awkward_dir))


def table_versions(store):
    return {
        name: version
        for name, table in tables.BY_NAME.items()
        if (version := store.version(table))
    }


def stored_vectors(store):
    model = models.read_model(store)
    return as_vectors(collect_sorted(model.users, "uid", "features")), as_vectors(
        collect_sorted(model.movies, "mid", "features")
    )


@pytest.mark.parametrize(
    "job",
    [
        upkeep.submit_ratings,
        upkeep.replay_rating_changes,
        upkeep.delete_ratings,
        upkeep.submit_tags,
        upkeep.delete_tags,
        upkeep.delete_movies,
        upkeep.register_users,
        upkeep.add_preferences,
        upkeep.delete_users,
    ],
)
def test_reapplying_requests_writes_nothing(store, job):
    requests_df = store.read(tables.API_REQUESTS)
    job(store, requests_df)
    first_run_versions = table_versions(store)
    job(store, requests_df.repartition(2))
    assert table_versions(store) == first_run_versions != {}


def test_register_users_matches_sequential_processing(store, awkward_dir):
    existing_users = table_rows(awkward_dir, "accounts", "username", "uid")
    names, uids = map(set, zip(*existing_users))
    requests = sorted(
        table_rows(
            awkward_dir, "api_requests", "request_id", "endpoint", "username", "ts"
        )
    )
    expected, new_accounts = [], []
    for request_id, _, name, ts in (
        request for request in requests if request[1] == "register"
    ):
        code_units = np.frombuffer((name or "").encode("utf-16-le"), "<u2").tolist()
        uid = (
            sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
            + 2**31
        ) % 2**32 - 2**31
        if not name:
            uid, status = None, "invalid"
        elif name in names or uid in uids:
            status = "name_taken" if name in names else "uid_collision"
        else:
            status = "registered"
            names.add(name)
            uids.add(uid)
            new_accounts.append((name, uid, True, ts, []))
        expected.append((request_id, name, uid, status))
    assert len({status for *_, status in expected}) == 4
    initial_accounts = collect_sorted(store.read(tables.ACCOUNTS))
    for batch_filter in ("request_id < 1400", "request_id >= 1400"):
        upkeep.register_users(
            store, store.read(tables.API_REQUESTS).filter(batch_filter)
        )
    assert_rows_equal(collect_sorted(store.read(tables.SIGN_UPS).drop("ts")), expected)
    assert_rows_equal(
        collect_sorted(store.read(tables.ACCOUNTS)), initial_accounts + new_accounts
    )


def test_incremental_index_refresh_matches_full_rebuild(store):
    requests_df = store.read(tables.API_REQUESTS)
    store.run(search.publish_documents, search.build_index)
    for job in (
        upkeep.submit_tags,
        upkeep.delete_tags,
        upkeep.delete_movies,
        search.refresh_index,
    ):
        job(store, requests_df)
    search.refresh_index(store, requests_df)
    refreshed_dfs = [store.read(table) for table in INDEX_TABLES]
    store.run(search.publish_documents, search.build_index)
    for table, refreshed_df in zip(INDEX_TABLES, refreshed_dfs):
        assert_rows_equal(
            collect_sorted(refreshed_df), collect_sorted(store.read(table))
        )


def test_user_and_neighbour_lists_match_stored_model(store):
    models.train_and_publish(store, ALSParams(5))
    users, movies = stored_vectors(store)
    assert collect_sorted(store.read(tables.MODEL_SETTINGS)) == [(1, 1, 5, 0.1, 5, 42)]
    expected = brute_force.best_dot_products(users, movies, 20, decimals=12)
    assert_rows_equal(collect_sorted(unnest(store.read(tables.USER_LISTS))), expected)
    assert_rows_equal(
        collect_sorted(unnest(store.read(tables.NEIGHBOUR_LISTS))),
        brute_force.neighbours(movies),
    )


def test_failure_between_factor_writes_preserves_previous_model(store, monkeypatch):
    for n_factors in (3, 4):
        previous_model = [
            collect_sorted(factors_df)
            for factors_df in vars(models.read_model(store)).values()
        ]
        with failing_to_write(monkeypatch, tables.MOVIE_FACTORS):
            models.train_model(store, ALSParams(n_factors))
        assert [
            collect_sorted(factors_df)
            for factors_df in vars(models.read_model(store)).values()
        ] == previous_model
        models.train_model(store, ALSParams(n_factors))
        assert {
            len(vector)
            for vectors in stored_vectors(store)
            for vector in vectors.values()
        } == {n_factors}


def test_retraining_includes_events_and_recommends_only_unrated_movies(
    store, awkward_dir
):
    models.retrain_with_events(store, store.read(tables.RATING_EVENTS), ALSParams(5))
    events = sorted(
        table_rows(awkward_dir, "rating_events", "seq", "uid", "mid", "score")
    )
    latest_scores = {(uid, mid): score for _, uid, mid, score in events}
    ratings = [
        row
        for row in table_rows(awkward_dir, "ratings", "uid", "mid", "score")
        if row[:2] not in latest_scores
    ]
    ratings += [(*pair, score) for pair, score in latest_scores.items()]
    users, movies = stored_vectors(store)
    expected = brute_force.best_dot_products(
        users, movies, 20, hidden={row[:2] for row in ratings}, decimals=12
    )
    assert_rows_equal(collect_sorted(unnest(store.read(tables.USER_LISTS))), expected)
    rmse = np.sqrt(
        np.mean(
            [(score - users[uid] @ movies[mid]) ** 2 for uid, mid, score in ratings]
        )
    )
    assert_rows_equal(
        collect_sorted(store.read(tables.MODEL_ERRORS)),
        [("train", len(ratings), 0, float(rmse))],
    )
