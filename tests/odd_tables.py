"""A small business directory dataset of edge cases. All data, including chats, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.support import make_arrow_table
from townvoice.schemas import ATTRIBUTE_COLUMNS, HOURS_COLUMNS, TABLES

BUSINESS_IDS = [f"b{n:02d}" for n in range(45)] + ["B00", "bé", "b😀", "b！"]
HOT_BUSINESS = "b00"

NAMES = [
    "Pizza Palace",
    "pizza palace",
    "100% Beef",
    "a_b\\c",
    "Café ☕😀",
    "Two\nLines",
    "",
    None,
]
PLACES = [
    *[("Alder", "AA")] * 4,
    ("ALDER", "AA"),
    (" Alder ", "AA"),
    ("Alder", "BB"),
    ("Élm", "BB"),
    ("Élm", ""),
    ("", "AA"),
    ("  ", None),
    (None, "AA"),
]
CATEGORIES = [
    *["Pizza, Eateries", " Pizza ,Bars,Pizza,,"] * 2,
    "Bars",
    "\xa0Bars, bars",
    ",Pizza",
    ", ".join(f"Trade {n}" for n in range(150)),
    "",
    None,
]
POINTS = [
    *[(40.0, -80.0)] * 2,
    (40.011, -80.003),
    (40.02, -80.0),
    (0.00004, 179.999),
    (-0.0004, -179.9985),
    (89.995, 10.0),
    (89.996, -170.0),
    (-120.0, 40.0),
    (None, 3.0),
]
STARS = [1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 0.0, 2.5, 3.5, 4.5, None]
WORDS = "pizza Crust STAFF slow cheap clean loud parking the a 42 naïve İstanbul 5\u212a".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \xa0\n",
    "日本語 😀",
    "  padded\ttext \n",
    "{braces} %s \\ 'quoted'",
]


class _RowFactory:
    def __init__(self):
        self.pick = random.Random(7).choice
        self.random = np.random.default_rng(7)
        self.themes = self.random.normal(size=(4, 384))

    def vector(self) -> list[float]:
        """Return a quantized embedding: usually unit norm, sometimes shorter, zero or a duplicate."""
        noise = self.pick([0.0, 0.3, 0.6, 0.6, 1.0]) * self.random.normal(size=384)
        direction = self.pick(self.themes) + noise
        norm = self.pick([1.0] * 18 + [0.5, 0.0])
        return (
            np.rint(direction / np.linalg.norm(direction) * norm * 128) / 128
        ).tolist()

    def text(self, word_counts: tuple[int, ...] = (3, 8, 20, 20, 400)) -> str | None:
        sentence = " ".join(self.pick(WORDS) for _ in range(self.pick(word_counts)))
        return self.pick(
            [sentence, sentence, f"😀 {sentence}.\nMore.", self.pick(EDGE_CASE_TEXTS)]
        )

    def question(self) -> str:
        return self.text((2, 4)) or ""

    def business(self, business_id: str | None) -> dict:
        optional_columns = [
            *HOURS_COLUMNS.values(),
            *ATTRIBUTE_COLUMNS.values(),
            "address",
            "postal_code",
        ]
        return {
            "business_id": business_id,
            "name": self.pick(NAMES),
            **dict(zip(("city", "state"), self.pick(PLACES), strict=True)),
            **dict(zip(("latitude", "longitude"), self.pick(POINTS), strict=True)),
            "categories": self.pick(CATEGORIES),
            "stars": self.pick(STARS),
            "review_count": self.pick([0, 7, 7, 120, None]),
            "is_open": self.pick([1] * 8 + [0, 2, None]),
            **{
                name: self.pick(["9:0-17:30", "u'free'", "None", "", None])
                for name in optional_columns
            },
        }

    def reviewed_business(self) -> str | None:
        other_id = self.pick([*BUSINESS_IDS[5:], "unlisted", "", None])
        return self.pick([HOT_BUSINESS, other_id, other_id])

    def review(self, review_id: str | None) -> dict:
        review_date = date(2021, 11, 29) + timedelta(
            self.pick([0, 1, 6, 7, *range(0, 600, 23)])
        )
        return {
            "review_id": review_id,
            "business_id": self.reviewed_business(),
            "user_id": self.pick(
                ["u0"] * 12 + [f"u{n}" for n in range(25)] + ["", None]
            ),
            "date": self.pick([review_date] * 12 + [None]),
            "stars": self.pick(STARS),
            "text": self.text(),
        }

    def changes(self, ids: list[str | None], make_row) -> list[dict]:
        change_feed = [
            {
                "change_id": change_id,
                "changed_at": datetime(2024, 1, self.pick([1, 2, 3])),
                "op": self.pick(["upsert"] * 5 + ["delete", "delete", "UPSERT", None]),
                **make_row(self.pick(ids)),
            }
            for change_id in range(3 * len(ids))
        ]
        return change_feed + change_feed[::7]

    def request(self, query_id: int) -> dict:
        return {
            "query_id": query_id,
            "question": self.question(),
            "doc_type": self.pick(
                ["all", "review", None] * 3 + ["business", "Review", ""]
            ),
            "city": self.pick([None] * 5 + ["", "alder", "ÉLM", " Alder", "nowhere"]),
            "min_stars": self.pick([None] * 4 + [0.0, -1.0, 3.5, 5.0]),
            "sentiment": self.pick([None] * 5 + ["", "Positive", "negative", "glad"]),
            "business_id": self.pick([None, self.reviewed_business()]),
            "top_k": self.pick([None, 1, 1, 1, 2, 6, 40, 0, -1, 2**31 - 1]),
            "embedding": self.vector(),
        }

    def turn(self, conv_id: int, turn: int) -> dict:
        return {
            "conv_id": conv_id,
            "turn": turn,
            "role": self.pick(["user", "user", "user", "assistant", "User"]),
            "text": self.question(),
            "sent_at": datetime(2024, 1, self.pick(range(1, 28))),
            "city": self.pick([None, None, "\t", " alder\xa0", "nowhere"]),
            "min_stars": self.pick([None, 1.0, 4.0]),
            "top_k": self.pick([None, 0, 2, 10]),
        }


def generate_edge_case_rows() -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so one business has a third of the reviews."""
    factory = _RowFactory()
    businesses = [factory.business(business_id) for business_id in BUSINESS_IDS]
    reviews = [factory.review(f"r{n * 7 % 900}") for n in range(900)]
    review_ids = [review["review_id"] for review in reviews]
    turn_numbers = [3, 0, 1, 2, 16_383, 16_384, 10**12]
    turns = [
        factory.turn(conv_id, turn) for turn in turn_numbers for conv_id in range(4)
    ]
    terms = [
        None,
        "",
        " \t",
        "%",
        "_",
        "PIZZA",
        " pizza ",
        "p_zz%ce",
        "100%",
        "\\",
        "😀",
        "_😀",
    ]
    terms += ["él", "el", "two_lines", "a_b\\c", "(", ".", "%%a%_", "pizza"]
    return {
        "businesses": businesses,
        "reviews": reviews + reviews[::20] + [reviews[0]] * 9,
        "business_vectors": [
            {"business_id": business_id, "embedding": factory.vector()}
            for business_id in [*BUSINESS_IDS[2:], "gone"]
        ],
        "review_vectors": [
            {
                "review_id": review["review_id"],
                "business_id": factory.pick([review["business_id"]] * 9 + ["b07"]),
                "embedding": factory.vector(),
            }
            for review in reviews[30:] + [factory.review(f"gone{n}") for n in range(20)]
        ],
        "business_changes": factory.changes(
            [*BUSINESS_IDS[:12], "unlisted", None], factory.business
        ),
        "review_changes": factory.changes(
            [*review_ids[:20], "new1", "new2", None], factory.review
        ),
        "dump_lines": [
            {
                "line_id": n,
                "entity": entity,
                "line": json.dumps({f"{entity}_id": f"d{n % 3}"}),
            }
            for n, entity in enumerate(["business", "review"] * 4)
        ],
        "search_requests": [factory.request(query_id) for query_id in range(70)],
        "chat_turns": turns + turns[::5],
        "conversations": [
            {
                **turn,
                "turn": factory.pick([*turn_numbers, -1, None]),
                "text": factory.text((2,)),
            }
            for turn in turns * 2
        ],
        "owner_prompts": [
            {
                "prompt_id": prompt_id,
                "business_id": factory.pick(
                    [None, "", "unlisted", "b01", factory.reviewed_business()]
                ),
                "business_name": factory.pick(NAMES),
                "prompt": factory.question(),
            }
            for prompt_id in range(30)
        ],
        "lookup_terms": [{"term_id": n, "term": term} for n, term in enumerate(terms)],
        "standing_questions": [
            {
                "topic_id": n,
                "topic": word,
                "question": f"{word}?",
                "embedding": factory.vector(),
            }
            for n, word in enumerate(WORDS[:5])
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table as a directory of two Parquet files and a file that readers must ignore."""
    for name, table_rows in rows_by_table.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir()
        (table_dir / "notes.txt").write_text("not a table")
        for part in range(2):
            table = make_arrow_table(TABLES[name], table_rows[part::2])
            pq.write_table(table, table_dir / f"part-{part}.parquet")
    return str(data_dir)
