"""Run one of the recommendation service's data jobs on a warehouse."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.als import SEED, ALSParams
from reelrank.operators.collaborative import predict
from reelrank.operators.content import HASH_SLOTS
from reelrank.operators.feeds import SHELF_LENGTH
from reelrank.operators.parsing import rating_payloads
from reelrank.plans import (
    feeds,
    loading,
    models,
    realtime,
    rebuild,
    search,
    statistics,
    upkeep,
)
from reelrank.queries import by_name
from reelrank.runtime import build_session, tidy_job
from reelrank.sources import streams, tables
from reelrank.sources.tables import Table
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming import aggregates, logs, queues, recommender
from reelrank.streaming.upkeep import keep_ratings, keep_tags

Command = Callable[[Warehouse, Namespace], None]

REQUEST_JOBS = {
    "all": upkeep.replay_requests,
    "sign-ups": upkeep.register_users,
    "preferences": upkeep.add_preferences,
    "user-removals": upkeep.delete_users,
    "ratings": upkeep.submit_ratings,
    "rating-removals": upkeep.delete_ratings,
    "rating-changes": upkeep.replay_rating_changes,
    "tags": upkeep.submit_tags,
    "tag-removals": upkeep.delete_tags,
    "movie-removals": upkeep.delete_movies,
    "index-refresh": search.refresh_index,
}

ENDPOINT_HANDLERS = {
    "search": search.answer_text_searches,
    "genres": search.answer_genre_searches,
    "cards": search.answer_with_cards,
    "same": feeds.answer_similar,
    "hot": feeds.answer_hot,
    "wish": feeds.answer_wish,
    "guess": feeds.answer_guess,
}

STREAM_JOBS = {
    "lists": (recommender.score_events, tables.RATING_EVENTS),
    "neighbours": (recommender.attach_neighbours, tables.RATING_EVENTS),
    "ratings": (keep_ratings, tables.RATING_EVENTS),
    "queues": (queues.keep_queues, tables.RATING_EVENTS),
    "movie-statistics": (aggregates.keep_movie_statistics, tables.RATING_EVENTS),
    "monthly-counts": (aggregates.keep_monthly_counts, tables.RATING_EVENTS),
    "daily-errors": (aggregates.keep_daily_errors, tables.RATING_EVENTS),
    "tags": (keep_tags, tables.API_REQUESTS),
}

OPTIONS = {
    "--movies": {"required": True, "help": "caret-separated movie file or folder"},
    "--ratings": {"required": True, "help": "comma-separated rating file or folder"},
    "--tags": {"required": True, "help": "comma-separated tag file or folder"},
    "--dump": {"required": True, "help": "ratings as JSON lines"},
    "--events": {"required": True, "help": "Parquet rating events"},
    "--requests": {"required": True, "help": "Parquet service requests"},
    "--pairs": {"required": True, "help": "Parquet rows with uid and mid"},
    "--output": {"required": True, "help": "new folder for the result"},
    "--run-id": {"required": True, "help": "repeat an id to resume that run"},
    "--factors": {"type": int, "default": ALSParams.factors},
    "--reg": {"type": float, "default": ALSParams.reg},
    "--seed": {"type": int, "default": SEED},
    "--max-neighbours": {
        "type": int,
        "help": "cut each list of similar movies to this length",
    },
    "--unseen": {
        "action": "store_true",
        "help": "leave out the movies that a user has rated",
    },
    "--recall": {
        "type": float,
        "help": "search approximately, aiming for this share of the true lists",
    },
    "--exact-terms": {
        "action": "store_true",
        "help": "compare genre words themselves, not their hash slots",
    },
    "--source": {
        "required": True,
        "help": "Parquet folder to follow, or with --kafka a topic",
    },
    "--sink": {
        "required": True,
        "help": "Parquet folder to append to, or with --kafka a topic",
    },
    "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "--text": {
        "action": "store_true",
        "help": "the source is a folder of numbered text logs",
    },
    "--payloads": {
        "action": "store_true",
        "help": "the source holds filtered payloads, not log lines",
    },
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--live": {
        "action": "store_true",
        "help": "keep running; by default stop once all input is done",
    },
    "change": {"choices": REQUEST_JOBS},
    "endpoint": {"choices": ENDPOINT_HANDLERS},
    "what": {"choices": STREAM_JOBS},
    "name": {"choices": by_name(), "metavar": "QUERY"},
    "table": {"choices": tables.BY_NAME, "metavar": "TABLE"},
}
_FILE_OPTIONS = ("--movies", "--ratings", "--tags")
_MODEL_OPTIONS = ("--factors", "--reg", "--seed")
_STREAM_OPTIONS = ("--source", "--checkpoint", "--live")

COMMANDS: dict[str, tuple[Command, Sequence[str], bool]] = {}


def command(
    name: str, *options: str, needs_warehouse: bool = True
) -> Callable[[Command], Command]:
    """Register a function as a sub-command that takes some of the ``OPTIONS``. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options, needs_warehouse
        return handler

    return register


@command("check", *_FILE_OPTIONS)
def _validate_inputs(store: Warehouse, args: Namespace) -> None:
    """Validate the input files and list the lines that a load would reject."""
    loading.check_delivery(store, _get_input_paths(args))


@command("load", *_FILE_OPTIONS)
def _load(store: Warehouse, args: Namespace) -> None:
    """Load the input files and publish their search documents."""
    loading.load_delivery(store, _get_input_paths(args))


@command("rebuild", *_FILE_OPTIONS, "--run-id", *_MODEL_OPTIONS, "--max-neighbours")
def _rebuild(store: Warehouse, args: Namespace) -> None:
    """Load the input files, then rebuild statistics, content-based recommendations and the model."""
    rebuild.full_rebuild(
        store,
        _get_input_paths(args),
        args.run_id,
        _get_als_params(args),
        args.seed,
        args.max_neighbours,
    )


@command("migrate", "--dump")
def _migrate(store: Warehouse, args: Namespace) -> None:
    """Migrate a JSON dump of ratings to a table with typed timestamps."""
    loading.migrate_rating_dump(store, args.dump)


@command("export-log")
def _export_log(store: Warehouse, args: Namespace) -> None:
    """Export the rating events as log lines with the rating marker."""
    loading.export_rating_log(store)


@command("statistics")
def _rebuild_statistics(store: Warehouse, args: Namespace) -> None:
    """Rebuild rating counts, monthly counts, mean scores and genre lists."""
    statistics.rebuild_statistics(store)


@command("refresh-statistics", "--events")
def _refresh_statistics(store: Warehouse, args: Namespace) -> None:
    """Apply a batch of events to the ratings and statistics of the affected movies."""
    statistics.refresh_statistics(
        store, _read_batch(store, tables.RATING_EVENTS, args.events)
    )


@command("merge-events", "--events")
def _merge_events(store: Warehouse, args: Namespace) -> None:
    """Merge a batch of events into the ratings, rewriting the table with one row per user and movie."""
    upkeep.merge_events(store, _read_batch(store, tables.RATING_EVENTS, args.events))


@command("split", "--seed")
def _split(store: Warehouse, args: Namespace) -> None:
    """Split the ratings into a training and a test table."""
    models.split_ratings(store, args.seed)


@command("evaluate", *_MODEL_OPTIONS)
def _evaluate(store: Warehouse, args: Namespace) -> None:
    """Report the holdout error for one set of hyperparameters."""
    models.evaluate_on_holdout(store, _get_als_params(args), args.seed)
    store.read(tables.MODEL_ERRORS).show()


@command("tune", "--seed")
def _tune(store: Warehouse, args: Namespace) -> None:
    """Compare sixteen hyperparameter combinations by holdout error and report the best."""
    models.tune_model(store, seed=args.seed).filter("is_best").show()


@command("train", *_MODEL_OPTIONS)
def _train(store: Warehouse, args: Namespace) -> None:
    """Train and store the rating model."""
    models.train_model(store, _get_als_params(args), args.seed)


@command("refit")
def _refit(store: Warehouse, args: Namespace) -> None:
    """Refit the stored model to the current ratings."""
    models.refit_model(store)


@command("retrain", "--events", *_MODEL_OPTIONS)
def _retrain(store: Warehouse, args: Namespace) -> None:
    """Train on ratings and events, and publish recommendations of unrated movies."""
    models.retrain_with_events(
        store,
        _read_batch(store, tables.RATING_EVENTS, args.events),
        _get_als_params(args),
        args.seed,
    )
    store.read(tables.MODEL_ERRORS).show()


@command("offline", *_MODEL_OPTIONS, "--max-neighbours")
def _run_offline_pipeline(store: Warehouse, args: Namespace) -> None:
    """Train the model, then publish user recommendations and similar movies."""
    models.train_and_publish(
        store, _get_als_params(args), args.seed, args.max_neighbours
    )


@command("predict", "--pairs", "--output")
def _predict(store: Warehouse, args: Namespace) -> None:
    """Score user-movie pairs with the stored model."""
    predict(
        store.spark.read.parquet(args.pairs), models.read_model(store)
    ).write.parquet(args.output)


@command("user-lists", "--unseen", "--recall")
def _publish_user_recommendations(store: Warehouse, args: Namespace) -> None:
    """Publish each user's top recommendations using the stored model."""
    models.publish_user_lists(
        store, store.read(tables.RATINGS) if args.unseen else None, args.recall
    )


@command("neighbours", "--max-neighbours")
def _publish_similar_movies(store: Warehouse, args: Namespace) -> None:
    """Publish each movie's similar movies using the stored model."""
    models.publish_neighbour_lists(store, args.max_neighbours)


@command("content", "--exact-terms")
def _publish_content_recommendations(store: Warehouse, args: Namespace) -> None:
    """Publish each movie's nearest neighbours by genre."""
    models.publish_content_lists(store, None if args.exact_terms else HASH_SLOTS)


@command("index")
def _rebuild_search_index(store: Warehouse, args: Namespace) -> None:
    """Rebuild the search documents, the index and the more-like-this lists."""
    store.run(search.publish_documents, search.build_index)
    search.publish_alike_lists(store, SHELF_LENGTH)


@command("pages")
def _publish_pages(store: Warehouse, args: Namespace) -> None:
    """Publish both feeds, the home pages and the detail pages from the stored recommendations."""
    store.run(
        feeds.publish_guess_feed, feeds.publish_wish_feed, feeds.publish_detail_pages
    )
    feeds.publish_home_pages(store)


@command("apply", "change", "--requests")
def _apply_requests(store: Warehouse, args: Namespace) -> None:
    """Apply one type of change from a batch of requests, or all types in request order."""
    REQUEST_JOBS[args.change](
        store, _read_batch(store, tables.API_REQUESTS, args.requests)
    )


@command("answer", "endpoint", "--requests", "--output")
def _handle_requests(store: Warehouse, args: Namespace) -> None:
    """Serve a batch of requests for one endpoint from the stored tables."""
    ENDPOINT_HANDLERS[args.endpoint](
        store, _read_batch(store, tables.API_REQUESTS, args.requests)
    ).write.parquet(args.output)


@command("snapshot")
def _snapshot(store: Warehouse, args: Namespace) -> None:
    """Snapshot the stored model's similarities for the next start of the real-time scorer."""
    realtime.publish_snapshot(store)


@command("backfill", "--events")
def _backfill(store: Warehouse, args: Namespace) -> None:
    """Backfill the queues and real-time recommendations in one batch, as if the events had been streamed."""
    realtime.backfill_live_lists(
        store, _read_batch(store, tables.RATING_EVENTS, args.events)
    )


@command(
    "filter-log", *_STREAM_OPTIONS, "--sink", "--text", "--kafka", needs_warehouse=False
)
def _filter_log(store: Warehouse, args: Namespace) -> None:
    """Stream the server log and forward its rating payloads to the sink."""
    log_stream = _read_text_stream(store.spark, tables.APP_LOG, args)
    if args.kafka:
        logs.forward_to_topic(
            log_stream, args.kafka, args.sink, args.checkpoint, args.live
        ).awaitTermination()
    else:
        logs.forward_to_folder(
            log_stream, args.sink, args.checkpoint, args.live
        ).awaitTermination()


@command("collect-events", *_STREAM_OPTIONS, "--payloads", "--text", "--kafka")
def _collect_events(store: Warehouse, args: Namespace) -> None:
    """Stream the server log and store its ratings as typed events."""
    logs.collect_events(
        store, _read_payload_stream(store.spark, args), args.checkpoint, args.live
    ).awaitTermination()


@command("score-log", *_STREAM_OPTIONS, "--payloads", "--text", "--kafka")
def _score_log(store: Warehouse, args: Namespace) -> None:
    """Stream the server log and update the ratings and real-time recommendations."""
    recommender.score_payloads(
        store, _read_payload_stream(store.spark, args), args.checkpoint, args.live
    ).awaitTermination()


@command("score-submissions", "--checkpoint", "--live")
def _score_submissions(store: Warehouse, args: Namespace) -> None:
    """Stream the log written by "apply ratings" and update the real-time recommendations."""
    recommender.score_submissions(store, args.checkpoint, args.live).awaitTermination()


@command("keep", "what", *_STREAM_OPTIONS)
def _run_stream_job(store: Warehouse, args: Namespace) -> None:
    """Incrementally update one dataset from a stream of rating events (API requests for tags)."""
    job, table = STREAM_JOBS[args.what]
    job(
        store,
        streams.follow_folder(store.spark, table, args.source),
        args.checkpoint,
        args.live,
    ).awaitTermination()


@command("rollover", *_STREAM_OPTIONS, *_MODEL_OPTIONS)
def _rollover(store: Warehouse, args: Namespace) -> None:
    """Keep updating the real-time recommendations while retraining, then switch to the new model."""
    events = streams.follow_folder(store.spark, tables.RATING_EVENTS, args.source)
    recommender.roll_over(
        store, events, args.checkpoint, args.live, _get_als_params(args), args.seed
    ).awaitTermination()


@command("query", "name", "--output", needs_warehouse=False)
def _run_query(store: Warehouse, args: Namespace) -> None:
    """Run a query from reelrank.queries on the --inputs directory."""
    by_name()[args.name](store.spark, args.inputs).write.parquet(args.output)


@command("compact", "table")
def _compact(store: Warehouse, args: Namespace) -> None:
    """Compact a table and its deltas into one directory."""
    store.compact(tables.BY_NAME[args.table])


@command("show", "table")
def _show(store: Warehouse, args: Namespace) -> None:
    """Print a table's first rows and its current data directories."""
    table = tables.BY_NAME[args.table]
    store.read(table).show()
    print(*store.live_paths(table), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered sub-commands."""
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, (handler, options, needs_warehouse) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="folder of the tables to read and write",
        )
        subparser.add_argument(
            "--inputs",
            help="folder of <table>.parquet files for tables that the warehouse lacks",
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = build_session(f"reelrank {args.job}")
    with tidy_job(spark):
        args.run(Warehouse(spark, args.warehouse, args.inputs), args)


def _get_input_paths(args: Namespace) -> dict[str, str]:
    return {"movies": args.movies, "ratings": args.ratings, "tags": args.tags}


def _get_als_params(args: Namespace) -> ALSParams:
    return ALSParams(args.factors, args.reg)


def _read_batch(store: Warehouse, table: Table, path: str) -> DataFrame:
    return store.spark.read.schema(table.schema).parquet(path)


def _read_text_stream(spark: SparkSession, table: Table, args: Namespace) -> DataFrame:
    if args.kafka:
        return streams.follow_topic(spark, table, args.kafka, args.source)
    if args.text:
        return streams.follow_text_log(spark, args.source).toDF(*table.columns)
    return streams.follow_folder(spark, table, args.source)


def _read_payload_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.payloads:
        return _read_text_stream(spark, tables.RATING_PAYLOADS, args)
    return rating_payloads(_read_text_stream(spark, tables.APP_LOG, args))
