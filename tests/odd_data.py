"""A small dataset of edge-case rows. All data, including the malformed text, is synthetic."""

import math
import random

USERS = [-(2**63), -7, *range(1, 140), 2**31, 2**40, 2**63 - 1]
MOVIES = [-3, *range(1, 27), 500, 2**33, 2**63 - 1]
NEW_USERS = [0, *range(1000, 1010)]
FEED_START = 1_735_689_600

TITLES = [
    None,
    "",
    " ",
    'The "Quiet" Hour, Again (2001)  ',
    "Back\\slash\\ (1999)",
    '\\"',
    "Two\nlines (1984)\n",
    "Carriage\r\nreturns\r(1985)",
    "\tÉté Rouge (1995)\t",
    "Series (2005-2007)",
    "Unclosed (1990",
    "Other digits (١٩٩٠)",
    "null",
    "#1 (1970) (1971)",
    '""',
    "Long " * 5000 + "(2020)",
]
GENRES = [
    None,
    "",
    "(no genres listed)",
    "Comedy",
    "comedy|Drama|",
    "Sci-Fi|War|Sci-Fi",
    "Drama| Comedy",
]
TAGS = [
    None,
    "",
    " \t",
    "Café",
    "cafe\u0301 ",
    "CAFÉ",
    "cafe",
    "so  slow",
    "So\tSlow",
    "\u00a0",
    "🎬",
    "～",
]

CSV_EXPORT = {
    "ratings.csv": [
        "userId,movieId,rating,timestamp",
        *(
            f"{user},{movie},{1 + (user * movie) % 9 / 2},{user}"
            for user in range(30)
            for movie in range(12)
        ),
        "userId,movieId,rating,timestamp",
        "",
        ",,",
        "1,2",
        "1,2,3",
        "1,2,3",
        "007,2,04.50,12345678901,extra",
        " 1,2,3,4",
        "-1,2,3,4",
        "1,2,.5,4",
        "1,2,5.,4",
        "1,2,1e0,4",
        "1,2,NaN,4",
        "1,2,5.01,4",
        "1,2,3\u2028",
        '"1",2,3,4',
        "١,2,3,4",
        f"{'9' * 18},2,3,9999999999",
        f"{'9' * 19},2,3,4",
        f"1,2,{'9' * 400},4",
    ],
    "movies.csv": [
        "movieId,title,genres",
        '1,"Lantern, The (1990)",Drama|War',
        '2,"unclosed,Drama',
        '3,"""Quiet"" Hour\\",',
        "4,,Western",
        '5,"",""',
        '"6", padded ,null',
        '7,stray"quote,Drama',
        '8,"closed"early,Drama',
        "9,too,many,fields",
        "x,No id,Drama",
        "",
        "9000,First,Comedy",
        "9000,Second,",
        '9001,"' + 'ab""' * 20_000 + '",Drama',
        '9002,"""",\u2028',
        "movieId,title,genres",
    ],
    "tags.csv": [
        "userId,movieId,tag,timestamp",
        "1,2,null,5",
        '1,2,"a, ""b""","7"',
        "1,2,,x",
        "1,,a,5",
        "1,2,a",
    ],
    "links.csv": [
        "movieId,imdbId,tmdbId",
        "1,0000012,007",
        "2,,",
        "2,,",
        ",1,1",
        "3,tt1,1",
        "4,1",
        "5,1,1,",
    ],
    "genome-tags.csv": [
        "tagId,tag",
        "1,old name",
        '1," SLOW, Dark "',
        "2,été",
        "3,",
        '4,""',
        "5,new",
        '1,"bad',
    ],
    "genome-scores.csv": [
        "movieId,tagId,relevance",
        "1,1,0.5",
        "1,1,0.5",
        "1,2,1",
        "1,3,0.5",
        "1,5,0",
        "1,9,0.5",
        "2,1,1.01",
        "2,1,0.5,",
        "2,1",
    ],
}


def tables():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(11)
    return {
        "ratings": _generate_rating_history(rng),
        "new_ratings": _generate_rating_feed(rng),
        "movies": [
            (movie, TITLES[i % len(TITLES)], GENRES[i % len(GENRES)])
            for i, movie in enumerate([*MOVIES[:4], *MOVIES[5:], 777, 778])
        ],
        "movie_links": [
            (1, "0000012", 7),
            (2, None, 7),
            (3, "", None),
            (2**33, "9", 2**40),
            (999, "1", 1),
        ],
        "movie_tags": [
            (
                rng.choice([1, 2, 3, 5000]),
                rng.choice([1, 2, 777, 998]),
                rng.choice(TAGS),
                None,
            )
            for _ in range(120)
        ],
        "genome_tags": [
            (1, "slow, dark"),
            (2, "Slow, Dark "),
            (3, "ÉTÉ"),
            (4, "ete"),
            (2**35, "x"),
            (-1, "y"),
            (8, "z"),
        ],
        "genome_scores": _generate_relevance_scores(rng),
        "user_factors": _factors(rng, [0, 1000, 4242, *USERS[::2], *USERS[1:60:2]]),
        "item_factors": _factors(rng, [*MOVIES[:7], *MOVIES[9:], 777]),
        "score_requests": [
            (
                rng.choice([None, 0, 0, 0, 1, 138, 9999]),
                rng.choice([None, 12345, *MOVIES]),
            )
            for _ in range(300)
        ],
        "export_lines": [
            (10 * line_number + file_index, name, line)
            for file_index, (name, lines) in enumerate(CSV_EXPORT.items())
            for line_number, line in reversed(list(enumerate(lines)))
        ],
    }


def _generate_rating(rng):
    if rng.random() < 0.06:
        return rng.choice([None, math.nan, math.inf, -1.0, 0.0, 45.0, 3.7])
    return rng.randint(1, 10) / 2


def _generate_rating_history(rng):
    timestamps = [
        None,
        -1,
        0,
        1_704_067_199,
        1_704_067_200,
        1_650_000_000,
        1_733_011_199,
    ]
    rows = [
        (user, movie, _generate_rating(rng), rng.choice(timestamps))
        for user in USERS
        for i, movie in enumerate(MOVIES)
        if rng.random() < (0.9, 0.3, 0.22, 0.35)[i % 4]
    ]
    recent_rows = [(1, movie, 4.0, 1_733_011_200) for movie in MOVIES[::3]]
    heavy_user_rows = [(2, movie, 4.5, 5) for movie in MOVIES]
    disconnected_rows = [
        (7000, 7001, 3.0, 1),
        (7001, 7000, 2.0, 1),
        (7001, 7002, 2.0, 1),
    ]
    return (
        rows
        + rows[::17]
        + [(3, 1, 5.0, 9)] * 900
        + recent_rows
        + heavy_user_rows
        + disconnected_rows
    )


def _generate_rating_feed(rng):
    rows = []
    for user in [*NEW_USERS, *USERS[:25]]:
        for movie in rng.sample([*MOVIES, 777], 14 if user in NEW_USERS[:8] else 3):
            arrived_sec = FEED_START + rng.randrange(20) * 43_200
            rated_sec = rng.choice(
                [
                    None,
                    0,
                    arrived_sec,
                    arrived_sec + 60,
                    arrived_sec - 86_400,
                    arrived_sec - 86_401,
                ]
            )
            rows.append(
                (
                    user,
                    movie,
                    _generate_rating(rng),
                    rated_sec,
                    arrived_sec * 10**6 + rng.choice([-1, 0, 1]),
                )
            )
    redelivered_rows = [(*row[:4], row[4] + 10**12) for row in rows[::9]]
    return rows + redelivered_rows + [(4242, 1, None, 1, 0), (1500, 888, 4.0, 1, 0)]


def _generate_relevance_scores(rng):
    values = [None, math.nan, -0.1, 1.5, 0.0, 1.0, 0.1, 0.2, 0.3, 0.7]
    rows = [
        (movie, tag, rng.choice(values))
        for movie in [*MOVIES[3:], 997]
        for tag in (1, 2, 3, 4, 2**35, -1, 99)
        if rng.random() < 0.9
    ]
    return [*rows, (1, 1, None), (2, 1, 0.0)]


def _factors(rng, ids):
    shared_vectors = [[0.0] * 8, [0.5] * 8, [1.5] * 8]
    return [
        (
            key,
            (
                rng.choice(shared_vectors)
                if i % 4 == 3
                else [rng.randint(-4, 6) / 4 for _ in range(8)]
            ),
        )
        for i, key in enumerate(ids)
    ]
