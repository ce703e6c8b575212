"""Tests for request log replay against a sequential reference, including overlapping batches and failures."""

import random
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean

import pytest
from pyspark.sql.functions import asc
from reelrank.operators.ranking import forward_fill
from reelrank.plans import upkeep
from reelrank.queries.shared_sql import CURRENT_RATINGS_CTE
from reelrank.queries.upkeep import request_log_replay_job
from reelrank.sources import tables, warehouse
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming import logs
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import (
    assert_rows_equal,
    from_epoch,
    configured,
    failing_to_write,
    collect_sorted,
    run_sql,
)

REQUIRED_FIELDS = {
    "rate": ("mid", "ui_score"),
    "remove_rating": ("mid",),
    "pref": ("arg",),
    "remove_user": (),
}
REQUIRED_FIELDS |= dict.fromkeys(("newtag", "remove_tag"), ("mid", "arg"))


@pytest.fixture(scope="module")
def restless_dir(spark, tmp_path_factory):
    """Write the edge-case tables with a synthetic log that repeatedly registers and deletes hash-colliding usernames."""
    rng = random.Random(2)
    rows = generate_edge_case_rows()
    names = ["Aa", "BB", "AaAa", "BBBB", "AaBB", "ann", "zoë", "user12", "", None]
    endpoints = ["register"] * 3 + ["remove_user"] * 2 + list(REQUIRED_FIELDS)
    for request_id in range(4000, 4500):
        choices = (
            endpoints,
            names,
            [1, 2, None],
            [None],
            [3.0, 7.25],
            ["Drama,War", "b", None],
        )
        rows[tables.API_REQUESTS].append(
            (request_id, from_epoch(request_id), *map(rng.choice, choices))
        )
    rows[tables.API_REQUESTS] += [
        (5000, from_epoch(0), "register", "last"),
        (5001, from_epoch(1), "pref", "last", 1, 1, 1.0, "War"),
    ]
    return write_tables(tmp_path_factory.mktemp("restless"), rows)


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), str(awkward_dir))


def replay_sequentially(data_dir) -> dict:
    def fetch_rows(sql: str) -> list[tuple]:
        return collect_sorted(run_sql(sql, data_dir))

    accounts = {
        name: [uid, is_new, ts, genres or []]
        for name, uid, is_new, ts, genres in fetch_rows("FROM accounts")
    }
    ratings = {
        (uid, mid): (score, ts)
        for uid, mid, score, ts in fetch_rows(
            f"WITH {CURRENT_RATINGS_CTE} FROM standing"
        )
    }
    tags, movies = fetch_rows("SELECT uid, mid, tag FROM movie_tags"), set(
        fetch_rows("SELECT mid FROM movies")
    )

    def handle_request(ts, endpoint, name, mid, ui_score, arg) -> str | None:
        if endpoint == "remove_movie":
            return (
                "missing_mid"
                if mid is None
                else movies.remove((mid,)) if (mid,) in movies else "unknown_movie"
            )
        if endpoint == "register":
            code_units = memoryview((name or "").encode("utf-16-le")).cast("H")
            uid = (
                sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
                + 2**31
            ) % 2**32 - 2**31
            if (
                not name
                or name in accounts
                or any(uid == account[0] for account in accounts.values())
            ):
                return (
                    "invalid"
                    if not name
                    else "name_taken" if name in accounts else "uid_collision"
                )
            accounts[name] = [uid, True, ts, []]
        if endpoint not in REQUIRED_FIELDS:
            return None
        if name not in accounts:
            return "unknown_user"
        parameters = {"mid": mid, "ui_score": ui_score, "arg": arg}
        if missing := [
            field for field in REQUIRED_FIELDS[endpoint] if parameters[field] is None
        ]:
            return f"missing_{missing[0]}"
        uid = accounts[name][0]
        if endpoint == "remove_user":
            del accounts[name]
        elif endpoint == "pref":
            accounts[name][1] = False
            accounts[name][3] += (
                arg.rstrip(",").split(",") if arg.strip(",") or not arg else []
            )
        elif endpoint == "rate":
            score = float(
                (Decimal(str(ui_score)) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
            ratings[uid, mid] = score, ratings.get((uid, mid), (score, ts))[1]
        elif endpoint == "remove_rating":
            ratings.pop((uid, mid), None)
        else:
            tags[:] = (
                [*tags, (uid, mid, arg)]
                if endpoint == "newtag"
                else [t for t in tags if t != (uid, mid, arg)]
            )
        return None

    outcomes = [
        (request_id, handle_request(*request))
        for request_id, *request in fetch_rows(
            "SELECT * EXCLUDE (num) FROM api_requests"
        )
    ]
    return {
        tables.ACCOUNTS: [(name, *account) for name, account in accounts.items()],
        tables.RATINGS: [(*pair, *rating) for pair, rating in ratings.items()],
        tables.MOVIE_TAGS: tags,
        tables.MOVIES: movies,
        tables.REFUSED_REQUESTS: [outcome for outcome in outcomes if outcome[1]],
    }


def test_forward_fill_crosses_partition_boundaries_within_group(spark):
    df = spark.range(900).selectExpr(
        "id", "id < 800 AS hot", "if(id IN (5, 700), id, NULL) AS value"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        filled_rows = collect_sorted(forward_fill(df, "hot", [asc("id")], "value"))
    assert [value for *_, value in filled_rows] == [None] * 5 + [5] * 695 + [
        700
    ] * 100 + [None] * 100


def test_replay_returns_accounts_with_rating_and_tag_statistics(spark, restless_dir):
    state = replay_sequentially(restless_dir)
    expected = []
    for name, uid, *rest in state[tables.ACCOUNTS]:
        scores = [
            score
            for rating_uid, _, score, _ in state[tables.RATINGS]
            if rating_uid == uid
        ]
        n_tags = sum(tag_uid == uid for tag_uid, _, _ in state[tables.MOVIE_TAGS])
        expected.append(
            (name, uid, *rest, len(scores), mean(scores) if scores else None, n_tags)
        )
    assert_rows_equal(
        collect_sorted(request_log_replay_job(spark, str(restless_dir))), expected
    )


def test_overlapping_batches_with_write_failure_match_sequential_replay(
    store, restless_dir, monkeypatch
):
    store = Warehouse(store.spark, store.root, str(restless_dir))
    requests_df = store.read(tables.API_REQUESTS)
    expected = replay_sequentially(restless_dir)
    with failing_to_write(monkeypatch, tables.MOVIE_TAGS):
        upkeep.replay_requests(store, requests_df.filter("request_id < 4200"))
    upkeep.replay_requests(store, requests_df.filter("request_id > 1000"))
    assert_rows_equal(
        collect_sorted(store.read(tables.ACCOUNTS)), expected[tables.ACCOUNTS]
    )
    assert_rows_equal(
        collect_sorted(store.read(tables.RATINGS), "uid", "mid", "score", "ts"),
        expected[tables.RATINGS],
    )
    assert_rows_equal(
        collect_sorted(store.read(tables.MOVIE_TAGS), "uid", "mid", "tag"),
        expected[tables.MOVIE_TAGS],
    )
    assert_rows_equal(
        collect_sorted(store.read(tables.REFUSED_REQUESTS), "request_id", "reason"),
        expected[tables.REFUSED_REQUESTS],
    )
    for table in (tables.MOVIES, tables.SEARCH_DOCUMENTS):
        assert_rows_equal(
            collect_sorted(store.read(table), "mid"), expected[tables.MOVIES]
        )
    for mid, tags_text in collect_sorted(
        store.read(tables.SEARCH_DOCUMENTS), "mid", "tags"
    ):
        tags = sorted(
            {
                tag
                for _, tag_mid, tag in expected[tables.MOVIE_TAGS]
                if tag_mid == mid and tag is not None
            }
        )
        assert tags_text == ("|".join(tags) if tags else None)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upkeep.submit_tags, tables.MOVIE_TAGS),
        (upkeep.add_preferences, tables.ACCOUNTS),
        (upkeep.submit_ratings, tables.RATING_LOG),
    ],
)
def test_overlapping_batch_applies_only_new_requests(store, job, table):
    requests_df = store.read(tables.API_REQUESTS)
    single_batch_store = Warehouse.scratch(store.spark, store.inputs)
    job(store, requests_df.filter("request_id < 2000"))
    for target in (store, single_batch_store):
        job(target, requests_df)
    assert collect_sorted(store.read(table)) == collect_sorted(
        single_batch_store.read(table)
    )
