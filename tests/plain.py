"""Unoptimised pure-Python reference implementations used to verify the library's results."""

import hashlib
import json
import math
import re
import string
from collections import Counter
from datetime import datetime, timezone
from functools import cache

from tests.rows import table_rows

EMOTICONS = [
    eyes + nose + mouth for eyes in ":;=" for nose in ("-", "") for mouth in "()dp"
] + ["<3"]


def is_space(char):
    return char.isspace() and char not in "\x1c\x1d\x1e\x1f"


def is_digit(char):
    return "0" <= char <= "9"


def find_run_end(text, pos, predicate, joiners=""):
    while pos < len(text):
        if predicate(text[pos]):
            pos += 1
        elif text[pos] in joiners and pos + 1 < len(text) and predicate(text[pos + 1]):
            pos += 2
        else:
            break
    return pos


def find_token_end(text, pos):
    for scheme in ("http://", "https://"):
        scheme_end = pos + len(scheme)
        if (
            text.startswith(scheme, pos)
            and scheme_end < len(text)
            and not is_space(text[scheme_end])
        ):
            return find_run_end(text, scheme_end, lambda char: not is_space(char))
    if text[pos] in "@#":
        return find_run_end(
            text, pos + 1, lambda char: char.isalpha() or is_digit(char) or char == "_"
        )
    if text[pos].isalpha():
        return find_run_end(text, pos, str.isalpha, "'-")
    if is_digit(text[pos]):
        return find_run_end(text, pos, is_digit, ".,")
    matches = [emoticon for emoticon in EMOTICONS if text.startswith(emoticon, pos)]
    return pos + len(matches[0]) if matches else pos + 1


@cache
def tokens(text):
    text, result, pos = (text or "").lower(), [], 0
    while pos < len(text):
        end = find_token_end(text, pos)
        if end - pos > 1 or not (
            is_space(text[pos]) or text[pos] in string.punctuation
        ):
            result.append(text[pos:end])
        pos = end
    return result


def shape(word):
    """Return the word's consonant/vowel pattern as a string of 'c' and 'v'."""
    pattern = ""
    for char in word:
        pattern += (
            "v" if char in "aeiou" or (char == "y" and pattern.endswith("c")) else "c"
        )
    return pattern


def measure(word):
    return shape(word).count("vc")


def ends_cvc(word):
    return shape(word).endswith("cvc") and word[-1] not in "wxy"


def apply_rules(word, rules, condition):
    pairs = [rule.split(">") for rule in rules.split()]
    matches = [
        (len(suffix), suffix, replacement)
        for suffix, replacement in pairs
        if word.endswith(suffix)
    ]
    if not matches:
        return word
    length, suffix, replacement = max(matches)
    return word[:-length] + replacement if condition(word[:-length], suffix) else word


@cache
def stem(word):
    """Stem a word with the Porter algorithm, following the steps in the 1980 paper."""
    if len(word) < 3 or not set(word) <= set(string.ascii_lowercase):
        return word
    word = apply_rules(word, "sses>ss ies>i ss>ss s>", lambda *_: True)
    stripped = apply_rules(
        word,
        "eed>ee ed> ing>",
        lambda s, suffix: measure(s) > 0 if suffix == "eed" else "v" in shape(s),
    )
    if stripped != word and not word.endswith("eed"):
        if stripped.endswith(("at", "bl", "iz")):
            stripped += "e"
        elif stripped[-2:] == stripped[-1] * 2 and shape(stripped)[-1] == "c":
            stripped = stripped if stripped[-1] in "lsz" else stripped[:-1]
        elif measure(stripped) == 1 and ends_cvc(stripped):
            stripped += "e"
    word = apply_rules(stripped, "y>i", lambda s, _: "v" in shape(s))
    word = apply_rules(
        word,
        """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e
        ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous
        aliti>al iviti>ive biliti>ble""",
        lambda s, _: measure(s) > 0,
    )
    word = apply_rules(
        word,
        "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>",
        lambda s, _: measure(s) > 0,
    )
    word = apply_rules(
        word,
        "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> "
        "ive> ize>",
        lambda s, suffix: measure(s) > 1 and (suffix != "ion" or s[-1] in "st"),
    )
    word = apply_rules(
        word, "e>", lambda s, _: measure(s) > 1 or (measure(s) and not ends_cvc(s))
    )
    return word[:-1] if measure(word) > 1 and word.endswith("ll") else word


def stems(text):
    return [stem(token) for token in tokens(text)]


@cache
def stop_list(folder):
    return frozenset(row["word"].lower() for row in table_rows(folder, "stop_words"))


def terms(folder, text):
    return [stem(token) for token in tokens(text) if token not in stop_list(folder)]


def unigrams(folder, text):
    return [word for word in stems(text) if word not in stop_list(folder)]


def ngrams(words, n):
    return [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]


def vocabulary(documents, size=20_000):
    """Return a mapping of term to (index, total count, document frequency, idf)."""
    term_counts = Counter(term for document in documents for term in document)
    doc_freq = Counter(term for document in documents for term in set(document))
    ranked_terms = sorted(
        (t for t in doc_freq if doc_freq[t] >= 3), key=lambda t: (-term_counts[t], t)
    )
    return {
        t: (
            index,
            term_counts[t],
            doc_freq[t],
            math.log((len(documents) + 1) / (doc_freq[t] + 1)),
        )
        for index, t in enumerate(ranked_terms[:size])
    }


def bag(document, vocab):
    """Return (index, term, count, tf, tfidf) per distinct in-vocabulary term, sorted by index."""
    term_counts = Counter(term for term in document if term in vocab)
    term_freq = {term: n / term_counts.total() for term, n in term_counts.items()}
    return sorted(
        (vocab[t][0], t, term_counts[t], tf, vocab[t][3] * tf)
        for t, tf in term_freq.items()
    )


def logistic(z):
    return 1 / (1 + math.exp(-z)) if z > -700 else 0.0


def sentiment(probability):
    return 0 if probability <= 0.33 else 2 if probability > 0.66 else 1


@cache
def saved_model(folder):
    return {row["term"]: row for row in table_rows(folder, "model_terms")}


def score(folder, text):
    """Return (in-vocabulary token count, probability, sentiment) using the saved model."""
    model = saved_model(folder)
    matched_terms = [model[term] for term in terms(folder, text) if term in model]
    z = model["(intercept)"]["weight"]
    z += sum(row["weight"] * row["idf"] / len(matched_terms) for row in matched_terms)
    return len(matched_terms), logistic(z), sentiment(logistic(z))


def label(folder, text):
    return score(folder, text)[2]


def bucket(line_id):
    return int(hashlib.md5(str(line_id).encode()).hexdigest()[:8], 16)


def auc(labelled_scores):
    """Compute ROC AUC from (is_positive, score) pairs, or return None if a class is missing."""
    positives, negatives = (
        [s for is_positive, s in labelled_scores if is_positive == target]
        for target in (True, False)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def compute_polarity_auc(rows, column="probability"):
    return auc(
        [(row["label"] == 4, row[column]) for row in rows if row["label"] in (0, 4)]
    )


def read_training_rows(folder):
    return [
        row
        for row in table_rows(folder, "train_posts")
        if row["label"] not in (None, 2)
    ]


def count_sentiments_by(rows, key):
    """Group rows that have a `label` and return each key with its total and per-sentiment counts."""
    return [
        (*key_values, *counts(posts))
        for key_values, posts in group_by(rows, key).items()
    ]


def normalize_text(text):
    return (text or "").strip(" \t\r\n").lower()


def passes(view, post):
    city = normalize_text(view["city"])
    geo_tags = view["geo_tags"]
    keyword = normalize_text(view["keyword"])
    place = post["place_name"]
    return (
        (not city or city == normalize_text((place or "").split(",")[0]))
        and (
            not geo_tags
            or "All" in geo_tags
            or (place is not None and place in geo_tags)
        )
        and (not keyword or keyword in (post["text"] or "").lower())
    )


def is_quantile(value, quantile, values, relative_error=0.001):
    n_below = sum(v < value for v in values)
    n_at_or_below = sum(v <= value for v in values)
    n = len(values)
    return (
        value in values
        and n_below <= (quantile + relative_error) * n + 1
        and n_at_or_below >= (quantile - relative_error) * n - 1
    )


def minute(post):
    return post["event_time"] and post["event_time"].replace(second=0, microsecond=0)


def hour(post):
    return post["event_time"] and minute(post).replace(minute=0)


def to_epoch_seconds(timestamp):
    return timestamp and math.floor(timestamp.replace(tzinfo=timezone.utc).timestamp())


def parse_json_object(line):
    """Parse a line as strict JSON, returning None if it is malformed or not an object."""
    try:
        value = json.loads(line or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def field(value, expected_type, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if type(value) is expected_type else None


def parse_feed_time(text):
    if not re.fullmatch(
        r"[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}", text
    ):
        return None
    try:
        timestamp = datetime.strptime(text[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return timestamp.astimezone(timezone.utc).replace(tzinfo=None)


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


@cache
def wire_messages(folder):
    """Parse the `wire_lines` table and return the valid messages with sentiment labels."""
    messages = []
    for line in table_rows(folder, "wire_lines"):
        payload = parse_json_object(line["line"]) or {}
        post = {
            name: as_text(payload.get(name))
            for name in ("created_at", "text", "place_name")
        }
        if post["created_at"] is not None and post["text"] is not None:
            tags = field(payload, list, "hashtags")
            post["hashtags"] = tags and list(map(as_text, tags))
            for axis in ("lon", "lat"):
                post[axis] = (
                    float(payload[axis])
                    if type(payload.get(axis)) in (int, float)
                    else None
                )
            post["event_time"] = parse_feed_time(post["created_at"])
            messages.append({**line, **post, "label": label(folder, post["text"])})
    return messages


@cache
def feed_lines(folder):
    """Return every feed line with its parse status (`fate`) and message fields."""
    records = []
    for line in table_rows(folder, "feed_lines"):
        payload = parse_json_object(line["line"])
        is_extended = field(payload, dict, "extended_tweet") is not None
        place = [
            field(payload, str, "place", part) for part in ("full_name", "country")
        ]
        created_at = field(payload, str, "created_at")
        text = field(
            payload,
            str,
            *(["extended_tweet", "full_text"] if is_extended else ["text"]),
        )
        status_conditions = {
            "blank": not (line["line"] or "").strip(),
            "malformed": payload is None,
            "no_created_at": created_at is None,
            "no_text": text is None,
            "other_language": field(payload, str, "lang") != "en",
            "kept": True,
        }
        post = {
            "fate": next(
                status for status, applies in status_conditions.items() if applies
            ),
            "is_extended": is_extended,
            "post_id": field(payload, int, "id"),
            "user_name": field(payload, str, "user", "screen_name"),
            "place_name": None if None in place else ", ".join(place),
            "event_time": parse_feed_time(created_at or ""),
        }
        records.append({**line, **post, "text": text, "label": label(folder, text)})
    return records


def read_feed_messages(folder):
    return [line for line in feed_lines(folder) if line["fate"] == "kept"]


def find_mentioned_keywords(folder, text):
    """Return the tracked keywords whose tokens appear consecutively in the text."""
    keywords = {
        " ".join(tokens(view["keyword"]))
        for view in table_rows(folder, "dashboard_views")
    }
    return [
        word
        for word in keywords
        if word and f" {word} " in f" {' '.join(tokens(text))} "
    ]


def cell(post):
    """Return the post's one-degree grid cell, or None if its coordinates are missing or invalid."""
    lon, lat = post["lon"], post["lat"]
    has_valid_coords = None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90
    return (math.floor(lon), math.floor(lat)) if has_valid_coords else None


def group_by(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def counts(posts):
    labels = [post["label"] for post in posts]
    return len(labels), *map(labels.count, (0, 1, 2))


def get_time_range(posts):
    event_times = [post["event_time"] for post in posts if post["event_time"]]
    return min(event_times, default=None), max(event_times, default=None)
