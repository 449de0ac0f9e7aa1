"""Small test datasets and builders. All reviews, authors and deliberately malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quillprint.schemas import FEATURES, JSON_KEYS
from quillprint.sources.tables import TABLE_SCHEMAS

LEXICON = [
    ("very", None, None, 1.5),
    ("pretty", 0.25, 0.5, 2.0),
    ("good", 0.5, 0.5, None),
    ("great", 0.75, 0.75, None),
    ("bad", -0.5, 0.5, None),
    ("awful", -1.0, 1.0, None),
    ("meh", -0.125, None, None),
    ("vague", None, 0.5, None),
    ("Blue", -0.5, 0.5, None),
]

EDGE_CASE_AUTHORS = [
    "",
    " padded ",
    'Doe, "J"',
    "ann",
    "Ann",
    "two\r\nlines",
    "～",
    "\U0001f600",
    "null",
    "back\\slash",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "the a of",
    " \n\x0b\n\x0c",
    "$12.99, $5k and a$7b; 21ST 1984 2009 1990s 3yrs 2wks 5m 3D 5lb 15lbs 2x4 [1] 4^_` 1,000 16gb",
    "café_x é12 12é İstanbul 5KG ١٢ \U0001f600good\U0001f600 1́st",
    "Not very bad.\tIsn't good!\rok.Fine? Never\ngreat... pretty pretty good, rock'n'roll don't'good",
    "__init__ _tmp a__b",
    "zyzzyva",
    "very " * 3000 + "good. " * 3000,
]

EDGE_CASE_VOTES = [
    None,
    [],
    [1],
    [0, 0],
    [3, 0],
    [3, 2],
    [1, 4, 9],
    [None, 4],
    [2, None],
    [-1, 2],
]

_SIGNATURE_WORDS = ["honestly", "frankly", "basically", "overall"]
_COMMON_WORDS = "the a of good bad great awful very not pretty meh vague blue book film toy price x 42 $9".split()


def write_rows(path: Path, table_name: str, rows: list) -> None:
    """Write rows to one Parquet file using the table's schema. Rows are tuples, or dicts that may omit columns."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write every table to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    """Write text files to ``output_dir`` and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(line + "\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def make_dump_line(text: object = "Fine.", **overrides: object) -> str:
    """Build one JSON line of a raw dump."""
    return json.dumps(
        {"reviewerID": "ann", "helpful": [1, 2], "reviewText": text, "overall": 4.0}
        | overrides
    )


def make_feature_line(review_id: object, **overrides: object) -> str:
    """Build one JSON line of a feature file."""
    features = {JSON_KEYS.get(name, name): 0.5 for name in FEATURES}
    return json.dumps(
        features
        | {"reviewId": review_id, "reviewerId": "ann", "stars": 5.0}
        | overrides
    )


def make_edit(
    edit_id: int,
    review_id: int,
    day: int,
    text: str | None = None,
    withdrawn: bool = False,
) -> tuple:
    """Build one ``review_edits`` row."""
    values = (None, None, None, None) if withdrawn else ("editor", [1, 2], text, 3.0)
    return (
        edit_id,
        review_id,
        *values,
        withdrawn,
        datetime(2014, 7, 1) + timedelta(days=day),
    )


def generate_author_reviews(
    authors: list[str], reviews_per_author: int, seed: int = 1
) -> list[dict]:
    """Generate reviews for up to four authors, each with a signature word and a bias towards one rating."""
    rng, reviews = random.Random(seed), []
    for i in range(reviews_per_author * len(authors)):
        author_index = i % len(authors)
        words = [
            *rng.choices(_COMMON_WORDS, k=rng.randint(2, 12)),
            _SIGNATURE_WORDS[author_index],
        ]
        review = {
            "review_id": 3 * i,
            "reviewer_id": authors[author_index],
            "product_id": f"p{rng.randrange(reviews_per_author // 2 + 1)}",
            "helpful": [rng.randint(0, 3), 3],
            "review_text": " ".join(
                word + rng.choice(["", "", "", ".", "!"]) for word in words
            ),
            "stars": float(
                author_index + 1 if rng.random() < 0.8 else rng.randint(1, 5)
            ),
        }
        reviews.append(review)
    return reviews


def generate_edge_case_tables() -> dict[str, list]:
    """Generate rows for every table, covering nulls, duplicates, ties, hot keys and text encoding edge cases."""
    rng = random.Random(7)
    cohort = EDGE_CASE_AUTHORS[:3]
    reviews = generate_author_reviews(cohort, 205)
    for i in range(88):
        review = {
            "review_id": (i - 20) * 2**33 + 1,
            "reviewer_id": rng.choice([None, None, *cohort, *EDGE_CASE_AUTHORS]),
            "product_id": rng.choice([None, "", "p1", "ann"]),
            "helpful": EDGE_CASE_VOTES[i % len(EDGE_CASE_VOTES)],
            "review_text": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            "stars": rng.choice([None, 0.0, 4.5, 5.0, 3e9]),
        }
        reviews.append(review)
    reviews.append({"review_id": 2, "review_text": "Unheardof"})

    edits = [
        make_edit(
            n,
            rng.choice([0, 0, 2, 3, 6, 5, 8, 11, 9]),
            rng.randint(0, 3),
            rng.choice(EDGE_CASE_TEXTS),
            n % 4 == 0,
        )
        for n in range(30)
    ]
    stored_features = [
        (
            rng.choice([None, 1, 1, 2, 2**40 + i, 2**41 + i]),
            (
                rng.choice([None, *EDGE_CASE_AUTHORS])
                if i % 8 == 0
                else EDGE_CASE_AUTHORS[(0, 2, 5)[i % 3]]
            ),
            *(
                rng.choice([None, 0.0, -0.05, 1.0, 0.7, rng.uniform(-1, 1)])
                for _ in range(5)
            ),
            rng.choice([None, 0, 5]),
            0.1,
            None,
            1e-300 if i == 0 else None,
            rng.random(),
        )
        for i in range(760)
    ]
    predictions = [
        (
            i,
            model,
            true_author,
            rng.choice([None, true_author, true_author, "", "nobody"]),
            scored_at,
        )
        for i in range(120)
        for model in rng.sample(["sentiment", "sentiment_tfidf", "other"], 2)
        for true_author in [
            rng.choice([None, "ann"]) if i % 9 == 0 else EDGE_CASE_AUTHORS[i % 5]
        ]
        for scored_at in [datetime(2014, 7, 1) + timedelta(hours=rng.randrange(72))]
    ]
    dump_lines = [
        make_dump_line(text, helpful=votes)
        for text, votes in zip(EDGE_CASE_TEXTS, EDGE_CASE_VOTES, strict=False)
    ]
    dump_lines += [
        "",
        " \t",
        "null",
        "[1]",
        "{}",
        '{"a": ',
        make_dump_line() + " x",
        make_dump_line(7),
        make_dump_line(overall="five"),
    ]
    feature_lines = [
        make_feature_line(1),
        make_feature_line(2, stars=4.5),
        make_feature_line("7", reviewerId=""),
        make_feature_line(None),
    ]
    feature_lines += ["", "{"]
    vector_lines = [
        '1\t{"tfidf_a": 16, "tfidf__x": 16.5}',
        '2\t{"tfidf_a": -1e-3}',
        "3\t{}",
    ]
    vector_lines += ['4\t{"tfidf_b": null}', "5", ""]
    return {
        "reviews": reviews,
        "review_edits": edits + edits[:5],
        "stored_features": stored_features + stored_features[1:9],
        "service_guesses": predictions + predictions[:40],
        "dump_lines": _make_line_rows(
            {"b.json": dump_lines, "B +%.gz": dump_lines[3:], "_é/x": dump_lines[::-1]}
        ),
        "feature_lines": _make_line_rows(
            {
                "f10": feature_lines,
                "f9": [make_feature_line(1, stars=2), make_feature_line(9)],
            }
        ),
        "vector_lines": _make_line_rows(
            {
                "v1": vector_lines,
                "v2": ['2\t{"tfidf_a": 0, "tfidf_c": 15.000005}', "1\t{"],
            }
        ),
        "lexicon": LEXICON,
        "stop_words": [
            ("the", "short"),
            ("the", "short"),
            ("of", "short"),
            ("Price", "short"),
            ("the", "long"),
        ],
    }


def _make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ][::-1]
