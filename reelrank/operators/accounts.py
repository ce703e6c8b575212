"""Sign-ups, genre preferences and account lookups for requests.

Usernames are compared exactly. A user id is a hash of the username, so two legacy accounts may share one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    lit,
    struct,
    when,
)

from reelrank.functions.text import comma_list, name_hash
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import collect_in_rank_order

# Parameters that each write endpoint requires, apart from a known username.
REQUIRED_PARAMETERS: Mapping[str, Sequence[str]] = {
    "rate": ("mid", "ui_score"),
    "remove_rating": ("mid",),
    "newtag": ("mid", "arg"),
    "remove_tag": ("mid", "arg"),
    "pref": ("arg",),
    "remove_movie": ("mid",),
}


def filter_by_endpoint(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return the requests made to any of the given endpoints."""
    return requests.filter(col("endpoint").isin(*endpoints))


def missing_parameter_reason() -> Column:
    """Return the rejection reason for a request that is missing a required parameter, or null otherwise."""
    required = (
        (endpoint, name)
        for endpoint, names in REQUIRED_PARAMETERS.items()
        for name in names
    )
    cases = (
        f"WHEN endpoint = '{endpoint}' AND {name} IS NULL THEN 'missing_{name}'"
        for endpoint, name in required
    )
    return expr(f"CASE {' '.join(cases)} END")


def validate_requests(
    requests: DataFrame, accounts: DataFrame, *endpoints: str
) -> DataFrame:
    """Return the requests to the given endpoints with their account's ``uid``, and a ``reason`` if they are invalid."""
    reason = when(col("uid").isNull(), "unknown_user").otherwise(
        missing_parameter_reason()
    )
    resolved = lookup_join(
        filter_by_endpoint(requests, *endpoints),
        accounts.select("username", "uid"),
        ["username"],
        "left",
    )
    return resolved.withColumn("reason", reason)


def find_accounts(usernames: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join account details on ``username`` and add a ``found`` flag."""
    joined = lookup_join(
        usernames,
        accounts.select("username", "uid", "is_first", "pref_genres"),
        ["username"],
        "left",
    )
    return joined.withColumn("found", col("uid").isNotNull())


def find_accounts_by_id(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each distinct ``uid`` with ``n_accounts`` and its earliest account, breaking ties by lowest username."""
    earliest = F.min(struct("ts", "username", "is_first", "pref_genres")).alias("first")
    accounts_by_uid = accounts.groupBy("uid").agg(
        count("*").alias("n_accounts"), earliest
    )
    joined = (
        users.select("uid")
        .distinct()
        .join(accounts_by_uid, "uid", "left")
        .fillna(0, ["n_accounts"])
    )
    return joined.select(
        "uid",
        "n_accounts",
        "first.username",
        "first.is_first",
        "first.ts",
        "first.pref_genres",
    )


def resolve_sign_ups(sign_ups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign each sign-up its ``uid`` and the ``status`` it would get if processed in request order.

    Requests only affect each other through a shared uid, and rejected ones reserve nothing.
    Each uid therefore goes to its earliest request that conflicts with no existing account,
    and no sequential pass is needed.
    """
    username = col("username")
    hashed = sign_ups.select(
        "request_id",
        "ts",
        "username",
        when(username != "", name_hash(username)).alias("uid"),
    )
    existing_names = accounts.select("username", lit(True).alias("name_in_use"))
    existing_ids = accounts.select("uid").distinct().withColumn("id_in_use", lit(True))
    flagged = lookup_join(
        lookup_join(hashed, existing_names, ["username"], "left"),
        existing_ids,
        ["uid"],
        "left",
    )
    winners = (
        flagged.filter(col("name_in_use").isNull() & col("id_in_use").isNull())
        .groupBy("uid")
        .agg(F.min(struct("request_id", "username")).alias("winner"))
    )
    is_later_duplicate = (username == col("winner.username")) & (
        col("request_id") > col("winner.request_id")
    )
    status = (
        when(col("uid").isNull(), "invalid")
        .when(col("name_in_use") | is_later_duplicate, "name_taken")
        .when(col("request_id") == col("winner.request_id"), "registered")
        .otherwise("uid_collision")
    )
    resolved = lookup_join(flagged, winners, ["uid"], "left")
    return resolved.select(
        "request_id", "username", "uid", status.alias("status"), "ts"
    )


def build_new_accounts(registered: DataFrame) -> DataFrame:
    """Convert successful sign-ups to accounts, with the first-visit flag set and no preferred genres."""
    return registered.withColumns(
        {"is_first": lit(True), "pref_genres": array().cast("array<string>")}
    )


def with_preferences(accounts: DataFrame, pref_requests: DataFrame) -> DataFrame:
    """Append the comma-separated genres in each request's ``arg`` to its account, in request order.

    ``is_first`` is cleared for every account with a request. ``pref_genres`` is never null in the result.
    """
    chosen_genres = pref_requests.groupBy("username").agg(
        flatten(collect_in_rank_order(comma_list(col("arg")), rank="request_id")).alias(
            "chosen"
        )
    )
    updated_columns = {
        "is_first": col("is_first") & col("chosen").isNull(),
        "pref_genres": concat(
            coalesce("pref_genres", array()), coalesce("chosen", array())
        ),
    }
    return (
        accounts.join(chosen_genres, "username", "left")
        .withColumns(updated_columns)
        .drop("chosen")
    )
