"""A small test dataset of edge cases and malformed records.

All posts, names and lines are synthetic, and many are intentionally corrupted.
"""

import json
from datetime import datetime, timedelta, timezone
from itertools import cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.sources.tables import SCHEMAS

START = datetime(2024, 3, 9, 22, 0, tzinfo=timezone.utc)
NAN = float("nan")


def at(seconds):
    return START + timedelta(seconds=seconds)


def format_feed_time(seconds):
    return f"{at(seconds):%a %b %d %H:%M:%S %z %Y}"


def make_wire_line(seconds=0, **fields):
    return json.dumps(
        {"created_at": format_feed_time(seconds), "text": "good day", **fields}
    )


def make_feed_line(seconds=0, **fields):
    return make_wire_line(
        seconds, **{"id": 2**63 - 1 - seconds, "lang": "en", **fields}
    )


def place(geometry_type, coordinates, country="Ardovia"):
    bounding_box = {"type": geometry_type, "coordinates": coordinates}
    return {
        "full_name": "Marrowvale, MV",
        "bounding_box": bounding_box,
        "country": country,
    }


def make_hashtag_entities(*texts):
    return {"hashtags": [{"text": text, "indices": [0, 1]} for text in texts]}


def write_table(path, table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_folder(folder, tables):
    for table_name, rows in tables.items():
        write_table(f"{folder}/{table_name}.parquet", table_name, rows)
    return str(folder)


TEXTS = [
    None,
    "",
    " \t\u00a0\u3000",
    "?!... --- '",
    "Good good GOOD day",
    "This is a bad, bad day :(",
    "the of and",
    "Loving the #Train @Conductor_9 http://example.org/a?b=1,2 <3 :-D",
    "Can't stop -- won't-stop'' rock--roll 1,000.50 3..4 x_y e_c",
    "TRAIN\u00a0training\u2003fed\nup",
    "Café CAFE\u0301 über ПРИВЕТ 今日は 👩\u200d💻 ❤️ it’s &amp;",
    "ｚ 𝐚 ｚ 𝐚 (intercept) intercept",
    "c++ is 50% off, fed. Up!",
    'she said "hi", \\ then left\r\n\u2028for good',
    "happy skies dying generalization wills " * 2_000 + "awful ending",
]
INVALID_TIMESTAMPS = [
    "",
    "yesterday",
    "2024-03-09T22:15:00Z",
    "Sat Mar 09 25:61:00 +0000 2024",
    "Fri Feb 30 10:00:00 +0000 2024",
    "Sat Mar 9 22:15:07 +0000 2024",
    "Sat Mar 09 22:15:07 +0000 2024 ",
    "Sat Mar 09 22:15:07 +0000 2024\n",
]
VALID_TIMESTAMPS = ["Mon Mar 09 22:15:07 -0530 2024", "Thu Feb 29 23:59:59 +1400 2024"]
NON_MESSAGE_LINES = [
    None,
    "",
    " \t\r",
    "\u00a0",
    "42",
    "null",
    '"text"',
    "[]",
    f"[{make_feed_line()}]",
    "{}",
    "<html>503</html>",
    make_feed_line()[:-1],
    make_feed_line()[:40],
    make_feed_line() + " trailing",
    make_feed_line() + make_feed_line(),
    make_feed_line() + "}",
    make_feed_line() + ',"x":1',
    make_feed_line() + ',"closed":true} any prose',
    make_feed_line() + ',{"seal":1}] any prose',
    f"{make_feed_line()},{make_feed_line()}",
    '1,"content":' + make_feed_line(),
    make_feed_line() + ',"content":' + make_feed_line(text="smuggled"),
    make_feed_line().replace('"', "'"),
    '{"delete":{"status":{"id":1,"text":"gone"}}}',
    make_feed_line(created_at=None),
    make_feed_line(text=None),
]
SQUARE = [[1, 2], [3, 2], [3, 4], [1, 4]]

FEED_LINES = [
    *NON_MESSAGE_LINES,
    *(make_feed_line(70 * n, text=text) for n, text in enumerate(TEXTS)),
    *(
        make_feed_line(created_at=timestamp)
        for timestamp in INVALID_TIMESTAMPS + VALID_TIMESTAMPS
    ),
    *(make_feed_line(lang=lang) for lang in (None, "EN", "en-gb", "es", 3, ["en"])),
    *[make_feed_line(id=None)] * 3,
    *(make_feed_line(5, user={"followers_count": n}) for n in range(3)),
    make_feed_line(5, text="same id, other text"),
    make_feed_line(entities=make_hashtag_entities("B", "a", "B")),
    make_feed_line(
        entities=make_hashtag_entities("short"),
        extended_tweet={"full_text": "long", "entities": make_hashtag_entities("x")},
    ),
    make_feed_line(
        entities=make_hashtag_entities("short"),
        extended_tweet={"full_text": "no tags of its own"},
    ),
    make_feed_line(entities=make_hashtag_entities("short"), extended_tweet=None),
    make_feed_line(entities=make_hashtag_entities("short"), extended_tweet="misshapen"),
    make_feed_line(extended_tweet={}),
    make_feed_line(extended_tweet={"full_text": None}),
    make_feed_line(
        quoted_status=json.loads(make_feed_line(extended_tweet={"full_text": "quoted"}))
    ),
    make_feed_line(text={"misshapen": 1}),
    *(make_feed_line(text=value) for value in (["misshapen"], True, 42)),
    *(
        make_feed_line(7, text=f"bad train {name}", user={"screen_name": name})
        for name in ("z", "a", None)
    ),
    make_feed_line(id=None, text="bad train"),
    make_feed_line(text='{"only looks": "nested"}'),
    make_feed_line(created_at={"misshapen": 1}),
    *(
        make_feed_line(entities=value, after="x")
        for value in (None, 1, [], {"hashtags": "x"})
    ),
    make_feed_line(place=place("Polygon", [SQUARE])),
    make_feed_line(place=place("Polygon", [SQUARE + SQUARE[:1], [[9.5, 9.5]]])),
    make_feed_line(place=place("Point", [[[-0.5, 7.25], [1, 1]]], country=None)),
    make_feed_line(place=place(None, [SQUARE])),
    *(
        make_feed_line(place=place("Polygon", value))
        for value in ([], [[]], None, "x", [1.5, 2], SQUARE)
    ),
    *(
        make_feed_line(place=value, entities=make_hashtag_entities("kept"))
        for value in ("Marrowvale", [1], {}, 7)
    ),
    json.dumps({"place": place("Point", [1.5, 2]), **json.loads(make_feed_line(9))}),
    f"  {json.dumps(json.loads(make_feed_line(11, text='é')), indent=1, ensure_ascii=False)}\r\n",
]

PLACES = [
    None,
    "Marrowvale, MV, Ardovia",
    " MARROWVALE\t, KD, Belmarra",
    "Marrowvale",
    "North Marrowvale, MV, Ardovia",
    "ØSTERBRAK, OB, Hyrmont",
    "",
    "All",
]
WIRE_LINES = [
    *NON_MESSAGE_LINES,
    *(
        make_wire_line(created_at=timestamp)
        for timestamp in INVALID_TIMESTAMPS + VALID_TIMESTAMPS
    ),
    *[make_wire_line(hashtags=["b", "A", "b"], lon=-0.5, lat=7)] * 3,
    *(
        make_wire_line(lon=value, lat=1.5)
        for value in ("12.5", "NaN", "", True, [1], {"x": 1}, None)
    ),
    *(
        make_wire_line(hashtags=value, place_name="kept")
        for value in ("x", "", 3, {"a": [1]}, [], [None])
    ),
    make_wire_line(text=42, place_name=1.5, hashtags=[7, "x"]),
    make_wire_line(relay={"text": "inner", "lon": 3}, TEXT="other key"),
]
# (arrival time, line) pairs covering the boundaries for early and late data.
ARRIVALS = [
    *((n / 10, line) for n, line in enumerate(WIRE_LINES)),
    *(
        (50 * n + delay, make_wire_line(50 * n, text=text, place_name=place_name))
        for n, text, place_name, delay in zip(
            range(90),
            cycle(TEXTS),
            cycle(PLACES),
            cycle([0, 3.5, 600, 600.001, -0.001, 2, 90_000]),
        )
    ),
    (5_400, make_wire_line(5_400)),
    (30, make_wire_line(400_000)),
]


def make_csv_line(*fields):
    return ",".join('"' + str(field).replace('"', '""') + '"' for field in fields)


CSV_LINES = [
    None,
    "",
    " \t",
    "label,id,date,query,user,text",
    "0,1,2024-03-09,q,u",
    "0,1,2024-03-09,q,u,text,more",
    "0,1,2024-03-09,q,u,text,",
    '0,1,2024-03-09,q,u,"never closed',
    '0,1,2024-03-09,q,u,stray " quote',
    '0,1,2024-03-09,q,u,"closed" early',
    '0,1,2024-03-09,q, "padded",text',
    r'0,1,2024-03-09,q,u,"no \" escape"',
    '4,1,2024-03-09,q,u,"ends in \\"',
    '4,1,2024-03-09,q,u,""""',
    ",,,,,",
    '"","","","","",""',
    "-1,-5,2024-02-30, q , u , untrimmed ",
    *(
        f"{label},1,x,q,u,text"
        for label in ("4.0", " 4", "+4", "-", "٤", 2**31, 2**31 - 1, "004")
    ),
    *(
        f"0,{post_id},x,q,u,text"
        for post_id in ("x", "1e3", 2**63, 2**63 - 1, -(2**63))
    ),
    *(
        make_csv_line(2, 7, timestamp, "q", "u", "dated")
        for timestamp in INVALID_TIMESTAMPS[:-1] + VALID_TIMESTAMPS
    ),
    *(
        make_csv_line(label, 9, "2024-3-9", "q", "u", text or "")
        for text, label in product(TEXTS, (0, 2, 4, 4))
    ),
]


def make_labelled_posts(labels):
    rows = enumerate(zip(cycle(TEXTS), labels))
    return [
        (3 * n - 7, label, n // 2 or None, None, "none", "user", text)
        for n, (text, label) in rows
    ]


SESSIONS = [
    "20240309-220000",
    "20240309-220000",
    "20240230-000000",
    "007",
    "zz/odd=name: 1%",
]
POSITIONS = [
    (None, None),
    (0, 0),
    (-0.5, 0.5),
    (180, -90),
    (45, 98),
    (NAN, 1),
    (1, None),
]
TAG_LISTS = [None, [], ["Rain", "rain", "CAFÉ"], [None, ""], ["café", " x"], ["b", "a"]]
TIMES = [
    at(0),
    at(59.999999),
    at(60),
    None,
    at(3_600),
    at(-90_000),
    at(61),
    at(7_201),
    at(0),
]
PROBABILITIES = [
    None,
    NAN,
    -0.1,
    1.5,
    0,
    0.07,
    0.33,
    0.5,
    0.5,
    0.57,
    0.66,
    1,
    0.3300000000000001,
]
GEO_TAGS = [
    None,
    [],
    ["All"],
    ["all"],
    [None],
    [None, PLACES[1], PLACES[1], ""],
    [None, "All"],
]

TABLES = {
    "feed_lines": [(5 * n, at(97.5 * n), line) for n, line in enumerate(FEED_LINES)],
    "wire_lines": [
        (1_000 - n, at(seconds), line) for n, (seconds, line) in enumerate(ARRIVALS)
    ],
    "corpus_lines": [
        (2 * n, file_name, line)
        for n, (file_name, line) in enumerate(
            product(["training.csv", "test.csv"], CSV_LINES)
        )
    ],
    "train_posts": make_labelled_posts([0, 4, 4, 0, None, 2, -1] * 30),
    "test_posts": make_labelled_posts([4, 0, 2, None, 3, 0, 4] * 5),
    "session_posts": [
        (session, timestamp, text, hashtags, place_name, *coordinates, label)
        for label, session, timestamp, text, hashtags, place_name, coordinates in zip(
            [0, 1, 2, 2, 0, 1, 1, 2, 0, 0, 9] * 30,
            cycle(SESSIONS),
            cycle(TIMES),
            cycle([*TEXTS, "trains", "rain"]),
            cycle(TAG_LISTS),
            cycle(PLACES),
            cycle(POSITIONS),
        )
    ]
    * 2,
    "session_batches": [
        (SESSIONS[0], 0, int(at(-5).timestamp()), 4, at(0.999)),
        (SESSIONS[0], 0, int(at(-5).timestamp()), 4, at(0.999)),
        (SESSIONS[0], 7, int(at(9).timestamp()), 3, at(0.998)),
        (SESSIONS[0], 2, None, 0, at(500)),
        (SESSIONS[0], 7, int(at(9).timestamp()), 3, at(900)),
        ("20240101-000000", 1, None, 0, at(5)),
    ],
    "holdout_scores": [
        *(
            (1, "mixed", label, prob)
            for label, prob in zip([0, 2, 4, 4, None, 3, 0] * 9, cycle(PROBABILITIES))
        ),
        *((None, "one class", 4, prob) for prob in (0.2, 0.9)),
        *((2, name, label, 0.5) for name in ("tied", "Tied") for label in (0, 2, 4)),
        (3, "unusable", None, 0.5),
        (3, "unusable", 4, NAN),
    ],
    "model_terms": [
        ("(intercept)", 0.0, 0.1),
        ("good", 1.5, 2.0),
        ("bad", 2.0, -3.0),
        ("dai", 1.0, 0.0),
        ("train", 2.5, -0.4),
        (":(", 3.0, -1.0),
        ("café", 3.0, 900.0),
        ("aw", 4.0, -9_000.0),
        ("happi", 1.0, 0.0),
        ("intercept", 1.0, -1.0),
    ],
    "stop_words": [
        (word, "general") for word in "The of and a is this will the can't".split()
    ],
    "city_names": [
        (city,)
        for city in ("Marrowvale\n", " marrowvale\r\n", "\n", "Østerbrak", "Nowhere")
    ],
    "dashboard_views": [
        (n, *settings)
        for n, settings in enumerate(
            product(
                [None, " \t", "MARROWVALE\n", "østerbrak"],
                GEO_TAGS,
                [
                    None,
                    " ",
                    " TRAIN ",
                    "c++",
                    "50%",
                    "e_c",
                    "Fed up",
                    ":(",
                    "%",
                    "café",
                ],
            )
        )
    ],
}
TABLES["subject_views"] = [
    (n, *view[1:], subjects)
    for n, (view, subjects) in enumerate(
        product(
            TABLES["dashboard_views"][::31],
            [
                None,
                [],
                ["3", "All"],
                ["all"],
                [None],
                ["-1", "-1", "02"],
                [*"01234", None],
            ],
        )
    )
]
