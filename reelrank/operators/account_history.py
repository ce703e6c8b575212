"""Resolve each request in a log to an account, when the same log also creates and deletes accounts.

Processing the log sequentially would run in a single task. Instead, each account gets a *lifetime*,
from the request that opened it to the next closure of its username, and requests are matched to lifetimes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelrank.functions.text import name_hash
from reelrank.operators.accounts import (
    filter_by_endpoint,
    missing_parameter_reason,
    build_new_accounts,
)
from reelrank.operators.joins import lookup_join, union_by_name
from reelrank.operators.ranking import forward_fill
from reelrank.runtime import checkpointed, materialise

_BEGINNING, _NEVER = -(2**63), 2**63 - 1


def build_account_lifetimes(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return existing and newly registered accounts with ``opened_at`` and ``closed_at``.

    Both are request ids. ``opened_at`` is null for an existing account, and ``closed_at`` for one that stays open.
    """
    closures = filter_by_endpoint(requests, "remove_user").selectExpr(
        "username", "request_id", "request_id AS closed_at"
    )
    first_closures = closures.groupBy("username").agg(
        F.min("closed_at").alias("closed_at")
    )
    existing = materialise(accounts.join(first_closures, "username", "left"))

    sign_ups = filter_by_endpoint(requests, "register").filter(col("username") != "")
    candidates = sign_ups.select(
        "request_id", "ts", "username", name_hash(col("username")).alias("uid")
    )
    for key in ("username", "uid"):
        reserved = existing.groupBy(key).agg(
            F.max(coalesce("closed_at", lit(_NEVER))).alias("until")
        )
        candidates = (
            lookup_join(candidates, reserved, [key], "left")
            .filter("until IS NULL OR until < request_id")
            .drop("until")
        )
    timeline = forward_fill(
        union_by_name(candidates, closures),
        "username",
        [desc("request_id")],
        "closed_at",
    )
    registered = _resolve_sign_up_chains(materialise(timeline.filter(isnotnull("uid"))))
    return union_by_name(
        existing,
        build_new_accounts(registered.withColumnRenamed("request_id", "opened_at")),
    )


def validate_requests_in_order(requests: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Add the ``uid`` that each request's username maps to as of that request, and a ``reason`` if it is rejected.

    ``account_lasts`` indicates whether that account is still open at the end of the log.
    """
    lifetime = struct("uid", "opened_at", "closed_at").alias("life")
    open_events = lifetimes.select(
        "username", coalesce("opened_at", lit(_BEGINNING)).alias("request_id"), lifetime
    )
    user_events = union_by_name(open_events, requests.filter(isnotnull("username")))
    timeline = forward_fill(
        user_events,
        "username",
        [asc("request_id"), asc_nulls_first("endpoint")],
        "life",
    )
    all_requests = union_by_name(
        timeline.filter(isnotnull("endpoint")), requests.filter(isnull("username"))
    )
    is_open = isnull("life.closed_at") | (col("request_id") <= col("life.closed_at"))
    resolved = all_requests.withColumn("uid", when(is_open, col("life.uid")))
    return resolved.withColumns(
        {"reason": _rejection_reason(), "account_lasts": isnull("life.closed_at")}
    ).drop("life")


def _rejection_reason() -> Column:
    endpoint = col("endpoint")
    sign_up_reason = (
        when(coalesce("username", lit("")) == "", "invalid")
        .when(isnull("uid"), "uid_collision")
        .when(~col("life.opened_at").eqNullSafe(col("request_id")), "name_taken")
    )
    return (
        when(endpoint == "register", sign_up_reason)
        .when(isnull("uid") & (endpoint != "remove_movie"), "unknown_user")
        .otherwise(missing_parameter_reason())
    )


def _resolve_sign_up_chains(sign_ups: DataFrame) -> DataFrame:
    """Return the successful sign-ups for each uid: the first, then the first after that account is closed, and so on.

    The chains are traversed by pointer jumping, so a username that is re-registered many times needs few passes.
    """
    sign_up_events = sign_ups.selectExpr(
        "uid", "request_id AS moment", "request_id AS successor"
    )
    close_events = sign_ups.selectExpr(
        "uid", "closed_at AS moment", "request_id"
    ).dropna()
    timeline = forward_fill(
        union_by_name(sign_up_events, close_events),
        "uid",
        [desc("moment"), desc("request_id")],
        "successor",
    )
    pointers = checkpointed(timeline.select("request_id", "successor").dropna())
    accepted = (
        sign_ups.groupBy("uid").agg(F.min("request_id").alias("request_id")).drop("uid")
    )
    while not (
        reached := accepted.join(pointers, "request_id").select("successor")
    ).isEmpty():
        accepted = checkpointed(accepted.union(reached))
        two_hops = lookup_join(
            pointers, pointers.toDF("successor", "further"), ["successor"]
        )
        pointers = checkpointed(
            two_hops.selectExpr("request_id", "further AS successor")
        )
    return sign_ups.join(accepted, "request_id", "left_semi")
