"""A small review dataset with skewed keys and dirty data. All of it, including the corrupted text, is synthetic."""

import random
import re
from datetime import date, timedelta

from reviewlake.schema import REVIEW_FIELDS
from tests.builders import HEADER, to_archive_line, make_timestamp, make_review

SENTIMENT_WORDS = (
    ("awful", "broke", "Useless!"),
    ("okay", "average", "so-so"),
    ("great", "loves", "(perfect)"),
)
FILLER_WORDS = (
    "the",
    "lamp",
    "was",
    "is",
    "Cables",
    "cables",
    "don't",
    "works.",
    "4k",
    "it,",
    "e.g.",
    "zzyzx",
)

EDGE_CASE_RATINGS = (
    " 3",
    "4 ",
    "05",
    "4.5",
    "4.0",
    "3,5",
    "0",
    "6",
    "-1",
    "+2",
    "N/A",
    "",
    "99999999999",
    "٣",
    "5\n",
    "1e1",
)
EDGE_CASE_BODIES = (
    "",
    " ",
    "  \t ",
    "... !!! ???",
    "12 34 56",
    " edge  blanks\tand\r\nbreaks\x0bof\fall kinds ",
    "no\xa0break\u2003spaces\x85part\x1cnothing here now",
    '"Quoted, with a \\ backslash and an "open quote',
    "Café naïve İstanbul 👍 great",
    "<br />Markup stays.<br /> Mr. Smith said: 'loves'?! -- was --",
    "word " * 1999,
    "word " * 2000,
)
EDGE_CASE_LINES = (
    "",
    "\t",
    "too\tshort",
    HEADER,
    to_archive_line(make_review("LONG")) + "\textra\tfields",
    to_archive_line(make_review("ENDLESS")) + "\tx" * 30_000,
    "\t" + to_archive_line(make_review("SHIFTED")),
    to_archive_line(make_review("QUOTE", review_headline='"Never closed')),
    to_archive_line(make_review("QUOTED", review_headline='"Closed"')),
    to_archive_line(
        make_review("HASH", marketplace="#US", review_body="ends in a backslash\\")
    ),
    to_archive_line(make_review("NUL", marketplace="\0US", review_body="\0nul\0")),
    *(
        to_archive_line(make_review("NUMBER", helpful_votes=text))
        for text in ("+3", " 3", "3.0", "2147483648", "-0", "x")
    ),
    *(
        to_archive_line(make_review("WIDE", customer_id=customer_id))
        for customer_id in (2**63 - 1, 2**63)
    ),
    *(
        to_archive_line(make_review("DATE", review_date=text))
        for text in (
            "2015-02-30",
            "2015-2-3",
            "2015",
            "2014-03-01 ",
            "2014-03-01T00",
            "0000-01-01",
            "2012-02-29",
        )
    ),
    *(
        to_archive_line(make_review(day, day))
        for day in ("0001-01-01", "1582-10-10", "9999-12-31")
    ),
)

_rng = random.Random(7)


def _pick_skewed_key(hot_key, other_key):
    return hot_key if _rng.random() < 1 / 3 else other_key


def _generate_body(sentiment: int) -> str:
    labels = [sentiment if _rng.random() < 0.8 else _rng.randrange(3) for _ in range(2)]
    words = [_rng.choice(SENTIMENT_WORDS[label]) for label in labels] + _rng.choices(
        FILLER_WORDS, k=_rng.randrange(8)
    )
    return " ".join(_rng.sample(words, len(words)))


def _generate_review(review_id: str, **overrides) -> dict:
    rating = _rng.choice((1, 2, 3, 3, 4, 5, 5))
    product_id = _pick_skewed_key("007", f"P{_rng.randrange(40)}")
    defaults = {
        "customer_id": _pick_skewed_key(2**40, _rng.randrange(-2, 40)),
        "product_id": product_id,
        "product_title": f'{product_id}, "{_rng.choice(("Lamp", "Lamp", "lamp"))}"',
        "product_category": _rng.choice(
            ("PC", "PC", "PC", "PC", "Books", "Books", "pc", "PC ")
        ),
        "star_rating": str(rating),
        "helpful_votes": _rng.randrange(-1, 5),
        "total_votes": _rng.randrange(50),
        "verified_purchase": _rng.choice("YYYNNy"),
        "review_body": _generate_body((0, 0, 1, 2, 2)[rating - 1]),
        "review_date": date(2015, 12, 31)
        - timedelta(days=97 * int(_rng.triangular(0, 30, 0))),
    }
    return make_review(review_id, hours=_rng.randrange(3), **{**defaults, **overrides})


def _generate_reviews() -> list[dict]:
    boundary_dates = (
        "1998-07-14",
        "1998-07-15",
        "2008-12-31",
        "2009-12-31",
        "2010-01-01",
        "2014-12-31",
        "2016-01-01",
    )
    edge_cases = [
        *(
            {field: None}
            for field in REVIEW_FIELDS
            if field not in ("review_id", "review_date")
        ),
        *({"star_rating": text} for text in EDGE_CASE_RATINGS),
        *(
            {"review_body": text, "review_date": date(2013, 5, 5)}
            for text in EDGE_CASE_BODIES
        ),
        *({"review_date": date.fromisoformat(day)} for day in boundary_dates),
        *(
            {"product_id": text}
            for text in ("", " 7", "7", 'a,"b"\r\n', "\uffff", "👍")
        ),
        *(
            {"product_category": text, "verified_purchase": flag}
            for text in ("", "null")
            for flag in ("", None)
        ),
        {"product_category": "Unrated", "product_id": "UNRATED", "star_rating": "N/A"},
        *[
            {
                "helpful_votes": 2**31 - 1,
                "total_votes": 2**31 - 1,
                "review_date": date(2001, 1, 1),
            }
        ]
        * 2,
    ]
    rows = [
        _generate_review(f"R{i}", **overrides)
        for i, overrides in enumerate([*[{}] * 300, *edge_cases])
    ]
    duplicates = _rng.sample(rows, 30)
    reloaded_rows = [
        {**row, "updated_ts": make_timestamp(5)} for row in _rng.sample(rows, 30)
    ]
    edited_rows = [
        {**row, "review_headline": _rng.choice((None, "", "fine"))}
        for row in _rng.sample(rows, 30)
    ]
    return [
        *rows,
        *duplicates,
        *reloaded_rows,
        *edited_rows,
        *(_generate_review("HOT") for _ in range(200)),
    ]


def _generate_lines(reviews: list[dict]) -> list[tuple]:
    archive_only_rows = [
        *(_generate_review(f"LATE{i}") for i in range(5)),
        make_review(None),
        make_review("NO-DATE", None),
    ]
    well_formed_lines = [
        re.sub("[\r\n]", " ", to_archive_line(row))
        for row in [*reviews[8:], *archive_only_rows]
    ]
    lines_by_file = {
        "large.tsv": [HEADER, *well_formed_lines[20:]],
        "small, odd.tsv": [HEADER.upper(), *well_formed_lines[:20], *EDGE_CASE_LINES],
        "headless.tsv": well_formed_lines[:2],
        "header-only.tsv": ["marketplace\t\treview_id"],
    }
    return [
        (file_name, line_no, line)
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_updates(reviews: list[dict]) -> list[dict]:
    existing_ids = [row["review_id"] for row in reviews[:40]]
    keys = [
        _pick_skewed_key(
            "HOT", _rng.choice([*existing_ids, *(f"NEW{i}" for i in range(20))])
        )
        for _ in range(120)
    ]
    updates = [
        {**_generate_review(key), "updated_ts": make_timestamp(_rng.randrange(-2, 8))}
        for key in keys
    ]
    updates_with_nulls = [
        {**_generate_review(key), field: None, "updated_ts": make_timestamp(9)}
        for key, field in zip(
            existing_ids,
            ("review_id", "review_date", "star_rating", "review_body", "product_id"),
        )
    ]
    return [
        {**row, "batch_no": _rng.choice((1, 2, 5))}
        for row in [*updates, *updates[:9], *reviews[:9], *updates_with_nulls]
    ]


def _generate_random_vector(dim: int) -> list[float]:
    return [_rng.gauss(0, 1) for _ in range(dim)]


_REVIEW_TOKENS = "awful break useless okay average so-so great love perfect the lamp be cable dont works it ... Lamp".split()
_REVIEW_DATE_RANGES = (
    (9, "2014-06-01", "2016-06-30"),
    (1, "0001-01-01", "2010-12-31"),
    (2, "2010-06-01", "2012-12-31"),
    (4, "2013-12-31", "2013-01-01"),
    (5, "2014-01-01", "2014-12-31"),
    (6, "2030-01-01", "2030-12-31"),
    (7, "2031-01-01", "9999-12-31"),
)
_DUPLICATE_REVIEW_TEXT = _generate_random_vector(10)

FIXED_TABLES = {
    "lemma_forms": [
        ("was", "is"),
        ("is", "be"),
        ("loves", "love"),
        ("broke", "break"),
        ("cables", "Cable 2"),
    ],
    "word_vectors": [(token, _generate_random_vector(100)) for token in _REVIEW_TOKENS],
    "sentiment_weights": [
        (label, label / 10, _generate_random_vector(100)) for label in (2, 0, 1)
    ],
    "load_slices": [
        (slice_no, date.fromisoformat(start), date.fromisoformat(end))
        for slice_no, start, end in _REVIEW_DATE_RANGES
    ],
}
REVIEWS = _generate_reviews()
TABLES = {
    **FIXED_TABLES,
    "reviews": REVIEWS,
    "review_lines": _generate_lines(REVIEWS),
    "review_updates": _generate_updates(REVIEWS),
    "unrated_texts": [
        (text_id, body, make_timestamp(_rng.choice((-0.001, 0, 23.999, 24, 100))))
        for text_id, body in enumerate(
            [None, *EDGE_CASE_BODIES, *(_generate_body(i % 3) for i in range(40))], -5
        )
    ],
    "customer_factors": [
        (2**40, _generate_random_vector(10)),
        (99, [0.0] * 10),
        *((i, _generate_random_vector(10)) for i in range(25)),
    ],
    "product_factors": [
        *((f"P{i}", _generate_random_vector(10)) for i in range(30)),
        *(
            (product_id, _DUPLICATE_REVIEW_TEXT)
            for product_id in ("007", "7", "\uffff", "👍", "UNSOLD")
        ),
    ],
}
