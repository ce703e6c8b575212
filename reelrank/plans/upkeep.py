"""Applying a batch of service requests to the stored collections.

Each job picks its own endpoints out of ``requests``. It first enters those that are new in a
journal, and then applies them as one warehouse step. So a request is applied once, however the
batches overlap, and a batch that was stopped is finished by whichever job runs next.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from reelrank.operators import accounts, ratings
from reelrank.operators.account_history import (
    build_account_lifetimes,
    validate_requests_in_order,
)
from reelrank.operators.accounts import filter_by_endpoint
from reelrank.operators.catalog import (
    TAG_KEY,
    get_latest_tag_removals,
    apply_tag_removals,
    extract_tag_rows,
)
from reelrank.operators.joins import build_key_filter, lookup_join, anti_join
from reelrank.operators.parsing import (
    filter_valid,
    format_rating_log_lines,
    filter_rejected,
)
from reelrank.operators.ratings import RATING_KEY
from reelrank.operators.realtime import advance_queues
from reelrank.plans.search import refresh_documents
from reelrank.runtime import materialise, run_concurrently
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse

RequestJob = Callable[[Warehouse, DataFrame], None]

_STEPS: dict[str, RequestJob] = {}


def _idempotent_request_job(*endpoints: str) -> Callable[[RequestJob], RequestJob]:
    """Make a job of a function that applies new requests through a step.

    They come with their account's ``uid`` at the start of the batch, and a ``reason`` if they are unusable then.
    """

    def register(apply: RequestJob) -> RequestJob:
        _STEPS[apply.__name__] = apply

        @wraps(apply)
        def job(store: Warehouse, requests: DataFrame) -> None:
            calls = filter_by_endpoint(requests, *endpoints)
            if n_batches := store.version(tables.REQUEST_JOURNAL):
                _recover_last_batch(store, n_batches)
                entered = store.read(
                    tables.REQUEST_JOURNAL, only=build_key_filter(calls, ["request_id"])
                )
                calls = anti_join(calls, entered, ["request_id"])
                if calls.isEmpty():
                    return
            step = store.step(f"requests-{n_batches + 1}")
            checked = accounts.validate_requests(
                calls, store.read(tables.ACCOUNTS, missing_ok=True), *endpoints
            )
            apply(
                step,
                step.append(
                    tables.REQUEST_JOURNAL,
                    checked.withColumn("job", lit(apply.__name__)),
                ),
            )
            step.finish()

        return job

    return register


def _recover_last_batch(store: Warehouse, version: int) -> None:
    steps = (store.step(f"requests-{number}") for number in range(version, 0, -1))
    step = next(
        (
            step
            for step in steps
            if step.is_finished() or step.has_written(tables.REQUEST_JOURNAL)
        ),
        None,
    )
    if step and not step.is_finished():
        batch = step.written(tables.REQUEST_JOURNAL)
        for (name,) in batch.select("job").take(1):
            _STEPS[name](step, batch)
        step.finish()


@_idempotent_request_job("rate")
def submit_ratings(store: Warehouse, requests: DataFrame) -> None:
    """Upsert submitted ratings, queue and log them, and report what became of each request.

    The log comes last, so a scorer that follows it finds each rating in the table and the queue.
    """
    store.prepare_lookups(tables.RATINGS)
    submissions = filter_valid(requests)
    events = ratings.submissions_to_events(submissions)
    stored = store.before(
        tables.RATINGS, only=build_key_filter(submissions, RATING_KEY)
    )
    queues = store.before(
        tables.SCORER_QUEUES,
        missing_ok=True,
        only=build_key_filter(submissions, ["uid"]),
    )
    run_concurrently(
        store.spark,
        lambda: store.append(tables.REFUSED_REQUESTS, filter_rejected(requests)),
        lambda: store.upsert(
            tables.RATINGS, ratings.apply_submissions(stored, submissions)
        ),
        lambda: store.upsert(tables.SCORER_QUEUES, advance_queues(events, queues)),
        lambda: store.append(
            tables.RATING_SUBMISSIONS, ratings.build_submission_report(requests, stored)
        ),
    )
    store.append(tables.RATING_LOG, format_rating_log_lines(events.orderBy("seq")))


def merge_events(store: Warehouse, events: DataFrame) -> None:
    """Replace the ratings by one row per user and movie, with a batch of events merged in."""
    store.replace(
        tables.RATINGS, ratings.merge_ratings(store.read(tables.RATINGS), events)
    )


@_idempotent_request_job("rate", "remove_rating")
def replay_rating_changes(store: Warehouse, requests: DataFrame) -> None:
    """Replace the ratings by the outcome of submissions and removals, taken in request order."""
    run_concurrently(
        store.spark,
        lambda: store.append(tables.REFUSED_REQUESTS, filter_rejected(requests)),
        lambda: store.replace(
            tables.RATINGS,
            ratings.replay_changes(
                store.before(tables.RATINGS), filter_valid(requests)
            ),
        ),
    )


@_idempotent_request_job("remove_rating")
def delete_ratings(store: Warehouse, requests: DataFrame) -> None:
    """Remove every stored row of the pairs that users withdrew."""
    store.replace(
        tables.RATINGS,
        anti_join(store.before(tables.RATINGS), filter_valid(requests), RATING_KEY),
    )


@_idempotent_request_job("newtag")
def submit_tags(store: Warehouse, requests: DataFrame) -> None:
    """Append submitted tags and refresh the search documents of their movies."""
    run_concurrently(
        store.spark,
        lambda: store.append(tables.REFUSED_REQUESTS, filter_rejected(requests)),
        lambda: refresh_documents(
            store,
            store.append(
                tables.MOVIE_TAGS, extract_tag_rows(filter_valid(requests), "newtag")
            ),
        ),
    )


@_idempotent_request_job("remove_tag")
def delete_tags(store: Warehouse, requests: DataFrame) -> None:
    """Remove the tags that users withdrew and refresh the search documents of their movies."""
    withdrawn = extract_tag_rows(filter_valid(requests), "remove_tag")
    store.replace(
        tables.MOVIE_TAGS,
        anti_join(store.before(tables.MOVIE_TAGS), withdrawn, TAG_KEY),
    )
    refresh_documents(store, withdrawn)


@_idempotent_request_job("remove_movie")
def delete_movies(store: Warehouse, requests: DataFrame) -> None:
    """Remove withdrawn movies from the catalogue and the search corpus. Their ratings and tags stay."""
    store.replace(
        tables.MOVIES, anti_join(store.before(tables.MOVIES), requests, ["mid"])
    )
    if store.version(tables.SEARCH_DOCUMENTS):
        refresh_documents(store, requests)


@_idempotent_request_job("register")
def register_users(store: Warehouse, requests: DataFrame) -> None:
    """Open an account for each sign-up whose name and id are free, and report every sign-up's status."""
    existing = store.before(tables.ACCOUNTS, missing_ok=True)
    decided = store.append(
        tables.SIGN_UPS, accounts.resolve_sign_ups(requests, existing)
    )
    store.append(
        tables.ACCOUNTS,
        accounts.build_new_accounts(decided.filter(col("status") == "registered")),
    )


@_idempotent_request_job("pref")
def add_preferences(store: Warehouse, requests: DataFrame) -> None:
    """Append the genres that users chose to their accounts, which ends their first visit."""
    updated = accounts.with_preferences(
        store.before(tables.ACCOUNTS), filter_valid(requests)
    )
    run_concurrently(
        store.spark,
        lambda: store.append(tables.REFUSED_REQUESTS, filter_rejected(requests)),
        lambda: store.replace(tables.ACCOUNTS, updated),
    )


@_idempotent_request_job("remove_user")
def delete_users(store: Warehouse, requests: DataFrame) -> None:
    """Remove closed accounts by name. Their ratings and tags stay."""
    store.replace(
        tables.ACCOUNTS,
        anti_join(store.before(tables.ACCOUNTS), requests, ["username"]),
    )


@_idempotent_request_job("register", "remove_user", *accounts.REQUIRED_PARAMETERS)
def replay_requests(store: Warehouse, requests: DataFrame) -> None:
    """Apply all kinds of change in request order, so that sign-ups and closures decide which later requests count.

    Nothing cascades: ratings and tags stay with their user id. A request that is refused, or
    withdraws a movie that is not or no longer in the catalogue, is quarantined with its reason.
    """
    log = requests.select(*tables.API_REQUESTS.columns)
    movies = store.before(tables.MOVIES)
    lives = materialise(build_account_lifetimes(log, store.before(tables.ACCOUNTS)))
    checked = materialise(
        _validate_movie_deletions(validate_requests_in_order(log, lives), log, movies)
    )
    changes = filter_valid(checked)
    choices = filter_by_endpoint(changes, "pref").filter("account_lasts")
    tags = store.before(tables.MOVIE_TAGS).unionByName(
        extract_tag_rows(changes, "newtag"), allowMissingColumns=True
    )
    run_concurrently(
        store.spark,
        lambda: store.append(tables.REFUSED_REQUESTS, filter_rejected(checked)),
        lambda: store.replace(
            tables.ACCOUNTS,
            accounts.with_preferences(lives.filter(isnull("closed_at")), choices),
        ),
        lambda: store.replace(
            tables.RATINGS,
            ratings.replay_changes(store.before(tables.RATINGS), changes),
        ),
        lambda: store.replace(
            tables.MOVIE_TAGS,
            apply_tag_removals(tags, get_latest_tag_removals(changes)),
        ),
        lambda: store.replace(
            tables.MOVIES,
            anti_join(movies, filter_by_endpoint(changes, "remove_movie"), ["mid"]),
        ),
    )
    refresh_documents(
        store, filter_by_endpoint(changes, "newtag", "remove_tag", "remove_movie")
    )


def _validate_movie_deletions(
    checked: DataFrame, log: DataFrame, movies: DataFrame
) -> DataFrame:
    firsts = (
        filter_by_endpoint(log, "remove_movie")
        .groupBy("mid")
        .agg(F.min("request_id").alias("request_id"))
    )
    effective = firsts.join(movies, "mid", "left_semi").select(
        "request_id", lit(True).alias("withdraws")
    )
    is_in_vain = (col("endpoint") == "remove_movie") & isnull("withdraws")
    marked = lookup_join(checked, effective, ["request_id"], "left")
    return marked.withColumn(
        "reason", coalesce("reason", when(is_in_vain, "unknown_movie"))
    ).drop("withdraws")
