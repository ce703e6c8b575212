"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the account names, the log lines and the deliberately
malformed text. Values are sampled from short lists to force key collisions and tied scores.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from reelrank.sources import tables
from reelrank.sources.tables import Table
from tests.support import arrow_table, from_epoch

MIDS = [-(2**63), -7, 0, *range(1, 44), 2**32 + 1, 2**63 - 1]
UIDS = [-(2**63), -2_000_000_000, -1, 0, 2112, *range(1, 12), 2**32 + 1, 2**63 - 1]
NAMES = [
    "ann",
    "Ann",
    "ann ",
    "zoë",
    "zoe\u0308",
    "😀",
    "",
    *(f"user{i}" for i in range(14)),
]
UNKNOWN_USERNAMES = [None, "Aa", "BB", "AaAa", "BBBB", "no one 😀 with a long name"]
WORDS = [
    "the",
    "the",
    "The",
    "of",
    "war",
    "WAR",
    "naïve",
    "東京",
    "r2",
    "٣٤",
    "sea",
    "king",
    "𝒜b",
    "x²",
    "it's",
    "-",
]
GENRES = "Drama|drama| Drama|Musical|Sci-Fi|Science Fiction|Award Winner|TV\tMovie|Comédie|".split(
    "|"
)
TAGS = [
    None,
    "",
    " ",
    "b",
    "B",
    "b ",
    "a|b",
    "a,b",
    "😀",
    "\uffff",
    "the war of the king",
]
DATES = [
    None,
    *"|March 4, 2003|march 04, 2003|MAY 1, 1500|February 29, 2001|Mar 4, 2003|May 1, 2020\n".split(
        "|"
    ),
]
SCORES = [-1.0, 0.0, 0.24, 0.25, 0.5, 2.5, 3.0, 3.0, 3.01, 4.15, 4.5, 5.0, 5.24, 5.25]
EPOCHS = [
    -1,
    0,
    1580515199,
    1580515200,
    1580515199999,
    1580515200000,
    2**31 - 1,
    10**11,
]
ID_FIELDS = ["1", "2", "3", "+2", "003", " 4\t", "-7", str(2**63 - 1)] * 3 + [
    str(2**63),
    "1.0",
    "٣",
    "",
]
SCORE_FIELDS = ["4", "4.5", "-1.0", "+3.00", " 2.5 "] * 4 + [
    "NaN",
    "1e1",
    "4.",
    ".5",
    "4.5d",
    "9" * 400,
    "4\u2028",
]
TIME_FIELDS = ["1580515199", "-1", "+5", "2147483647"] * 4 + [
    "2147483648",
    "1580515199999",
    "",
    "5\u0085",
]
ENDPOINTS = (
    "search genres info tag remove_movie same hot guess wish login myrate register remove_user mytag pref".split()
    + ["rate", "remove_rating", "newtag", "remove_tag"] * 4
)
MARKER = "MOVIE_RATING_PREFIX:"


def generate_edge_case_rows(seed: int = 5) -> dict[Table, list[tuple]]:
    """Generate rows for every input table, skewed so one movie and one user each account for about a third."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_mid() -> int:
        return choice([1, choice(MIDS[:8]), choice(MIDS)])

    def random_uid() -> int:
        return choice([1, choice(UIDS[:6]), choice(UIDS[:-3] + UIDS[-2:])])

    def random_text(max_words: int) -> str | None:
        return (
            None
            if rng.random() < 0.1
            else choice([" ", ", "]).join(
                rng.choices(WORDS, k=rng.randint(0, max_words))
            )
        )

    def random_genres() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "|".join(rng.choices(GENRES, k=rng.randint(1, 3)))
        )

    def random_timestamp():
        return from_epoch(
            choice([-0.5, 1719791999.999999, 1719792000, 1722470400.25, 1725148800])
        )

    def random_delimited_line(separator: str, *values: str) -> str:
        return separator.join(
            choice([values] * 8 + [values[:-1], (*values, "extra"), ()])
        )

    def random_event_line(separator: str, value_choices: list[str]) -> str:
        return random_delimited_line(
            separator,
            choice(ID_FIELDS),
            choice(ID_FIELDS),
            choice(value_choices),
            choice(TIME_FIELDS),
        )

    def random_log_line() -> str | None:
        line = f"INFO : {MARKER}{random_event_line('|', SCORE_FIELDS)}"
        return choice(
            [line] * 8
            + [
                None,
                "",
                MARKER,
                line.lower(),
                line + line,
                MARKER + line[7:],
                f"{line}\n\tat X",
            ]
        )

    def random_request_arg(endpoint: str) -> str | None:
        if endpoint == "genres":
            return choice(
                [
                    None,
                    "",
                    "DRAMA",
                    "dramma",
                    "darma",
                    "drama ",
                    "tv",
                    "tw",
                    "fii",
                    "comedie",
                    "m😀sica😀",
                    "sc",
                ]
            )
        if endpoint == "pref":
            return choice(
                [
                    None,
                    "",
                    ",",
                    ",,Drama",
                    "Drama,,",
                    "Drama, war",
                    "Science fiction,Drama",
                ]
            )
        return choice(TAGS[:6]) if "tag" in endpoint else random_text(5)

    def random_request(request_id: int) -> tuple:
        endpoint = choice(ENDPOINTS)
        username = choice([NAMES[5], choice(NAMES), choice(NAMES + UNKNOWN_USERNAMES)])
        if endpoint == "register":
            username = choice([username, *UNKNOWN_USERNAMES])
        mid = choice([None, 99, *(random_mid() for _ in range(8))])
        num = choice([None, -1, 0, 1, 6, 50, 2**31 - 1])
        ui_score = choice([None, 7.0, 7.25, 8.29, -0.01, 10.0, 99.0])
        return (
            request_id,
            random_timestamp(),
            endpoint,
            username,
            mid,
            num,
            ui_score,
            random_request_arg(endpoint),
        )

    def random_vector() -> list[float]:
        gaussian_vector = [rng.gauss(0.5, 0.7) for _ in range(4)]
        return (
            choice(
                [gaussian_vector] * 8
                + [[0.0] * 4, [1.0, 0.0, 0.0, 0.0], [3.0, 4.0, 0.0, 0.0], [-1.0] * 4]
            )
            + [0.0] * 44
        )

    def random_unique_ids(count: int) -> list[int]:
        return rng.sample(range(-count, 5 * count), count)

    preferences = [
        None,
        [],
        [""],
        ["drama"],
        ["Science fiction"],
        ["Drama", "War", "Western"],
        ["Music", "Music"],
    ]
    return {
        tables.MOVIE_LINES: [
            (
                random_delimited_line(
                    "^",
                    choice(ID_FIELDS),
                    *(random_text(2) or " " for _ in range(6)),
                    random_genres() or "",
                    '"x"',
                    "",
                ),
            )
            for _ in range(40)
        ],
        tables.RATING_LINES: [
            (random_event_line(",", SCORE_FIELDS),) for _ in range(200)
        ],
        tables.TAG_LINES: [(random_event_line(",", TAGS[1:]),) for _ in range(100)],
        tables.MOVIES: [
            (
                mid,
                random_text(3),
                random_text(40),
                None,
                choice(DATES),
                "",
                "en",
                random_genres(),
                random_text(4),
                random_text(2),
            )
            for mid in MIDS[:5] + MIDS[7:]
        ],
        tables.RATINGS: [
            (random_uid(), random_mid(), choice(SCORES), choice(EPOCHS))
            for _ in range(160)
        ],
        tables.MOVIE_TAGS: [
            (random_uid(), random_mid(), choice(TAGS), choice(EPOCHS))
            for _ in range(200)
        ],
        tables.ACCOUNTS: [
            (
                username,
                [*UIDS, 1, 2112, 77][i],
                choice([True, False]),
                random_timestamp(),
                preferences[i % len(preferences)],
            )
            for i, username in enumerate(NAMES)
        ],
        tables.RATING_EVENTS: [
            (seq, random_uid(), random_mid(), choice(SCORES), random_timestamp())
            for seq in random_unique_ids(150)
        ],
        tables.APP_LOG: [(seq, random_log_line()) for seq in random_unique_ids(200)],
        tables.API_REQUESTS: [
            random_request(request_id) for request_id in random_unique_ids(700)
        ],
        tables.MOVIE_FACTORS: [(mid, random_vector()) for mid in MIDS[:-5] + MIDS[-2:]],
        tables.USER_FACTORS: [(uid, random_vector()) for uid in UIDS[::2] + [1]],
    }


def write_tables(output_dir: Path, rows_by_table: dict[Table, list[tuple]]) -> Path:
    """Write each table as ``<name>.parquet``."""
    for table, rows in rows_by_table.items():
        columns = {
            **table.required,
            **({"ts_raw": "bigint"} if "ts_raw" in table.optional else {}),
        }
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
        pq.write_table(arrow_table(schema, rows), output_dir / f"{table.name}.parquet")
    return output_dir
