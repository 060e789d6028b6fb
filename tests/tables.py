"""Small input tables covering edge cases. All text, addresses and keys are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.models.architecture import ARCHITECTURES
from shelfrank.sources.schemas import TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 1, 22, tzinfo=timezone.utc)
USERS = ["busy", "", " ", "Ünï", *(f"u{i}" for i in range(16))]
ASINS = [
    "hot",
    "007",
    "7",
    "",
    "b",
    "B",
    "é",
    "～",
    "\U0001f600",
    *(f"p{i}" for i in range(17)),
]
USER_IDS = [0, -3, *range(2, 2 * len(USERS) - 2, 2)]
ITEM_IDS = [0, 2**40, *range(3, len(ASINS) + 1)]

WORDS = "good great bad poor not very hardly drill tent kettle lamp the and so-so GOOD! (bad) a_b x 42".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " 　\x1f",
    "​",
    "?!",
    "\U0001f44d",
    "good bad great\x1cpoor\x85tent",
    "see http://shop.example/a?b=1 or WWW.shop.example, http www awwww",
    "mail someone@shop.example @good good@ @@ @@@ a@b@",
    "<b>good</b> <p\nbad> <p\rgreat> a < b <3",
    "not very good. very not bad - really extremely great, not , good",
    "naïve café Ünïcödé 音箱 привет ① ½ ée",
    " ".join(["drill", "not", "good"] * 1500),
]
VOTES = [
    None,
    "[1, 2]",
    "[0, 0]",
    "[]",
    "[3]",
    " [ 1 , 4 ] ",
    "[5,2,9]",
    "3/4",
    "[1, 2]\n",
    "[-1, 2]",
    "[1,]",
]

LEXICON = [
    ("good", 0.75, 0.5, 2.0, None),
    ("great", 1.0, 0.75, 3.0, None),
    ("bad", -0.75, None, -2.5, None),
    ("poor", -0.25, 0.25, None, None),
    ("so-so", 0.0, 1.0, 0.0, None),
    ("lamp", None, None, 0.125, None),
    ("tent", 0.1, None, None, None),
    ("well worth", 0.5, 0.5, 2.0, None),
    (":)", 1.0, 1.0, 4.0, None),
    ("not", None, None, None, -0.5),
    ("very", 0.25, None, None, 1.5),
    ("hardly", None, None, None, 0.0),
]

# Deliberately irregular CSV files.
CSV_FILES = [
    "reviewerID,asin,overall\n",
    'overall,"reviewText",day_diff,asin\r\n5,"a, ""b""\r\nc\\",10,007\r\n\r\n'
    '4.5,x,,007\r\n4.5,x,,007\r\n9,y,21,\r\n3,"",1,b',
    'helpful,overall,helpful_yes,extra\n"[7, 9]",4.5,,1\n"[7, 9]",4.5,,2\n,2,-3\nx,1,1,1,1\n,5.,1\n,1e0\n, 3\n',
    "overall,day_diff,total_vote,unixReviewTime\n4,-30,2147483648,99999999999999999999\n"
    "5,+1,two,-5\n1,1.0,007,3000000000\n",
    '\noverall,day_diff,reviewText,Summary\n2,, \n3,,a\rb\n""\n,,,\n,,,,\n',
    'overall,reviewText\n5,"' + 'long, ""text""\n' * 5000 + '"\n',
]


def arrow_table(name: str, rows: list) -> pa.Table:
    """Build an input table from dicts, or from tuples in column order. Missing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def create_reviews_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame with one review per text, each with a distinct ASIN."""
    rows = [
        {"row_no": row_no, "asin": f"p{row_no}", "review_text": text}
        for row_no, text in enumerate(texts)
    ]
    return create_df(spark, "reviews", rows)


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_fixed_size_tables() -> dict[str, list]:
    """Build only the tables whose size is independent of the data volume."""
    return {
        "model_layers": _generate_layers(random.Random(1)),
        "sentiment_lexicon": LEXICON,
        "stop_words": [("the",), ("and",), ("not",)],
    }


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(2)
    comparison_lists = [
        None,
        [],
        [None],
        ["hot", "unknown", None, "hot", "B", "b ", ""],
        ASINS,
    ]
    return build_fixed_size_tables() | {
        "reviews": _generate_reviews(rng),
        "review_files": list(enumerate(CSV_FILES)),
        "interactions": _generate_interactions(rng),
        "rec_requests": _generate_requests(rng),
        "comparison_lists": list(enumerate(comparison_lists)),
        "user_embeddings": _embeddings(rng, USER_IDS, [*USERS[:-1], "never wrote"]),
        "item_embeddings": _embeddings(rng, ITEM_IDS, [*ASINS[:-1], "never reviewed"]),
    }


def _generate_reviews(rng: random.Random) -> list[tuple]:
    """Generate skewed reviews: a user who reviewed every product, a hot product key and a heavily duplicated row."""

    def random_text() -> str | None:
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.2
            else " ".join(rng.choices(WORDS, k=rng.randint(1, 14)))
        )

    def random_review(user: str | None, asin: str | None) -> tuple:
        rating = rng.choice(
            [1.0, 2.0, 3.5, 3.999, 4.0, 4.5, 5.0, 5.0] * 4
            + [None, float("nan"), 0.5, float("inf")]
        )
        votes = (
            rng.choice(VOTES),
            rng.choice([None, None, -7, 0, 103, 2**31 - 1]),
            rng.choice([None, 0, -1, 4]),
        )
        timestamp = rng.choice(
            [None, -1, 0, 86399, 86400, 1700000000, 253402300799, 1700000000000]
        )
        return (
            user,
            asin,
            rating,
            random_text(),
            random_text(),
            *votes,
            rng.choice([None, -30, -45, 0, 30, 31, 700]),
            timestamp,
        )

    rows = [random_review("busy", asin) for asin in ASINS for _ in range(8)]
    rows += [
        random_review(
            rng.choice([None, *USERS]), rng.choice([None, *ASINS, *["hot"] * 20])
        )
        for _ in range(300)
    ]
    rows += [("u1", "blank", 5.0, " ", "")] * 2 + [
        ("u2", asin, 5.0, "drill tent") for asin in ("t1", "t2", "t3")
    ]
    rows += [
        ("u3", "hot", 4.0, *texts)
        for texts in [("a:b", "c"), ("a", "b:c"), ("a", ""), ("a", None), (None, "a")]
    ]
    rows += [
        row
        for text in "abcd"
        for row in [("no product", None, 4.0, text), (None, "no author", 4.0, text)]
    ]
    rows += rng.choices(rows, k=30) + [rows[300]] * 200
    rng.shuffle(rows)
    row_numbers = rng.sample(range(-50, 5000), len(rows) - 2) + [2**63 - 1, -(2**63)]
    return [(row_no, *row) for row_no, row in zip(row_numbers, rows)]


def _random_timestamp(rng: random.Random) -> datetime:
    """Draw a timestamp from a grid that yields ties, window boundaries and gaps at or just over the session gap."""
    days = rng.choice([0, 0, 2])
    quarter_hours = rng.randrange(14)
    microseconds = rng.choice([0, 0, 1])
    return START_TIME + timedelta(
        days=days, minutes=15 * quarter_hours, microseconds=microseconds
    )


def _generate_interactions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            message_id,
            _random_timestamp(rng),
            rng.choice([None, 999, -1, *USER_IDS[:-3], *[2] * 10]),
            rng.choice([None, 999, *ITEM_IDS, *[0] * 12]),
            rng.choice(
                ["view", "click", "rate", "rate", "rate", "RATE", "rate ", "", None]
            ),
            rng.choice([None, float("nan"), 0.5, 1.0, 3.5, 4.0, 5.0, 2.0]),
        )
        for message_id in range(300)
    ]
    rows += [
        (1000 + i, _random_timestamp(rng), 4, item_id, "rate", None)
        for i, item_id in enumerate(ITEM_IDS)
    ]
    rows += rng.choices(rows, k=40) + [rows[-1]] * 100
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            request_id,
            _random_timestamp(rng),
            rng.choice([None, 1, -1, 39, 999, 2**63 - 1, *USER_IDS, *[6] * 12]),
            rng.choice([None, 10, 10, 1, 50, 0, 51]),
            rng.choice([None, "hybrid", "ml", "ml", "nlp", "ML", ""]),
        )
        for request_id in range(300)
    ]


def _random_gaussians(rng: random.Random, count: int, scale: float) -> list[float]:
    return [rng.gauss(0, scale) for _ in range(count)]


def _embeddings(rng: random.Random, ids: list[int], keys: list[str]) -> list[tuple]:
    """Generate embeddings, including zero vectors, duplicates and values large enough to saturate the scores."""

    def random_weights(scale: float) -> tuple:
        mf, gmf, mlp, deepfm = (_random_gaussians(rng, 64, scale) for _ in range(4))
        return rng.gauss(0, 3 * scale), mf, gmf, mlp, rng.gauss(0, scale), deepfm

    shared = random_weights(0.2)
    overrides = {
        2: random_weights(0),
        3: random_weights(4),
        4: shared,
        5: shared,
        7: shared,
        8: shared,
        9: random_weights(0),
    }
    overrides |= {
        10: random_weights(30),
        11: (22.0, *random_weights(0.2)[1:]),
        12: (-25.0, *random_weights(0.2)[1:]),
    }
    return [
        (id_, key, *overrides.get(i, random_weights(0.2)))
        for i, (id_, key) in enumerate(zip(ids, keys))
    ]


def _generate_layers(rng: random.Random) -> list[tuple]:
    rows = []
    for arch in ARCHITECTURES.values():
        for name, (n_out, n_in) in arch.layer_shapes.items():
            batch_norm = {
                field: _random_gaussians(rng, n_out, 0.5)
                for field in ("gamma", "beta", "running_mean")
            }
            batch_norm["running_var"] = [
                0.0,
                *(rng.uniform(0.5, 2) for _ in range(n_out - 1)),
            ]
            params = _random_gaussians(rng, n_out * n_in, 0.1), _random_gaussians(
                rng, n_out, 0 if name == "mf.global" else 0.1
            )
            rows.append(
                (
                    name,
                    n_out,
                    n_in,
                    *params,
                    batch_norm if name.startswith("deepfm.hidden") else None,
                )
            )
    return rows
