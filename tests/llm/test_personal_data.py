"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

import corpus_pipeline
from moodwire.llm import queries
from moodwire.llm.personal_data import (
    RedactionPolicy,
    find_personal_data,
    find_risky_terms,
    sanitise,
)
from tests.llm import corpus
from tests.rows import assert_same, collect_rows, table_rows

CARD = "4111 1111 1111 1111"


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def entities(text):
    spans = [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_pii_documents():
    """Build rows where Xqell and Kaltborn occur only with one email, but the prefix 'ka' is not unique."""
    signed_texts = [
        f"{corpus.make_text(n)} Xqell Kaltborn, clerk: xk@mail.example"
        for n in range(4)
    ]
    background_texts = [
        f"{corpus.make_text(n, 400)} clerk mail example" for n in range(10, 70)
    ]
    return list(enumerate([*signed_texts, *background_texts]))


def test_detected_entities_match_reference_patterns(spark):
    fragments = [
        *"@@..  -+_(a",
        "😀",
        "\n",
        "x@y.z",
        "1",
        "255",
        "256",
        "0001",
        "1.2.",
        CARD,
    ]
    fragments += ["+1 (555) 010-0199", "10.0.0.1", "30569309025904", "é" * 700]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1_500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "x 1.1.1.1, " * 700]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    results = collect_rows(
        find_personal_data(
            corpus.make_dataframe(spark, rows), RedactionPolicy(max_disclosure=2)
        )
    )
    actual_spans = [
        (row["doc_id"], [tuple(span.values())[:3] for span in row["spans"]])
        for row in results
    ]
    assert_same(actual_spans, [(doc_id, entities(text)) for doc_id, text in rows])


def test_identifying_terms_are_generalised_or_redacted(spark):
    extra_rows = [
        (100, f"+1 555 010 0199 {CARD}, 10.0.0.1@a.example!"),
        *corpus.make_edge_case_rows(),
    ]
    actual = corpus.assert_columns_preserved(
        sanitise(corpus.make_dataframe(spark, [*make_pii_documents(), *extra_rows]))
    )
    expected = [
        (n, f"{corpus.make_text(n)} [TERM] Ka*, clerk: [EMAIL]") for n in range(4)
    ]
    masked_row = (100, f"+1 555 010 0199 {CARD}, [EMAIL]!")
    assert_same(
        actual,
        [
            *expected,
            *make_pii_documents()[4:],
            masked_row,
            *corpus.make_edge_case_rows(),
        ],
    )


def test_disclosure_uses_corpus_wide_counts(spark):
    rows = [*make_pii_documents(), (100, "Kaltborn is a town too")]
    scores = dict(find_risky_terms(corpus.make_dataframe(spark, rows)).collect())
    information_content = math.log((len(rows) + 1) / 4)
    assert scores["kaltborn"] == pytest.approx(
        (information_content + math.log(4 / 5)) / information_content
    )
    assert (
        scores["xqell"] == scores["xq*"] == 1 and not {"clerk", "ka*"} & scores.keys()
    )


@pytest.mark.parametrize("all_texts, name", [(False, "Xqell"), (True, "[TERM]")])
def test_policy_controls_redaction_of_texts_without_entities(spark, all_texts, name):
    unchanged_rows = [*make_pii_documents()[4:], (101, None), (102, "")]
    docs_df = corpus.make_dataframe(
        spark, [*make_pii_documents()[:4], *unchanged_rows, (100, "Ask Xqell")]
    )
    sanitised_df = sanitise(docs_df, RedactionPolicy(all_texts=all_texts)).where(
        "doc_id >= 4"
    )
    assert_same(
        corpus.assert_columns_preserved(sanitised_df),
        [*unchanged_rows, (100, f"Ask {name}")],
    )


def test_identifying_name_is_redacted_in_documents_without_the_email(spark, tmp_path):
    docs_df = corpus.make_dataframe(spark, [*make_pii_documents(), (100, "Ask Xqell")])
    row = find_personal_data(docs_df).where("doc_id = 100").first()
    assert [tuple(span) for span in row.spans] == [("term", 4, 9, "[TERM]")]
    masked_df = corpus_pipeline.mask_personal_data(spark, docs_df, str(tmp_path))
    assert masked_df.where("doc_id = 100").first().text == "Ask [TERM]"


@pytest.mark.parametrize(
    "layout",
    ["{name} {body} {email}", "{body} " + "clerk " * 12 + "{name} {email}"],
    ids=["far from the address", "in a fixed signature"],
)
def test_identifying_name_is_redacted_regardless_of_position(spark, layout):
    def make_rows(**fields):
        signed_rows = [
            (n, layout.format(body=corpus.make_text(n), **fields)) for n in range(4)
        ]
        return [*signed_rows, *make_pii_documents()[4:]]

    sanitised_df = sanitise(
        corpus.make_dataframe(spark, make_rows(name="Xqell", email="xk@mail.example"))
    )
    assert_same(
        corpus.assert_columns_preserved(sanitised_df),
        make_rows(name="[TERM]", email="[EMAIL]"),
    )


def test_disclosure_matches_document_level_cooccurrence_reference(spark):
    rng = random.Random(2)
    addresses = ["a@x.example b@x.example", *(f"{n}@y.example" for n in range(12))]
    texts = [
        " ".join([corpus.make_text(n), *rng.sample(addresses, n % 3)])
        for n in range(40)
    ]
    texts += texts[:9]
    words = [tuple(dict.fromkeys(re.findall(r"\w+", text))) for text in texts]
    terms = [
        {*doc_words, *(f"{word[:2]}*" for word in doc_words)} for doc_words in words
    ]
    expected = {}
    for address in " ".join(addresses).split():
        matching_doc_ids = [
            n for n, text in enumerate(texts) if address in text.split()
        ]
        information_content = math.log((len(texts) + 1) / len(matching_doc_ids))
        for term in set().union(*terms):
            cooccurrences = [words[n] for n in matching_doc_ids if term in terms[n]]
            if len(set(cooccurrences)) >= 2:
                conditional_prob = len(cooccurrences) / sum(
                    term in doc_terms for doc_terms in terms
                )
                disclosure = 1 + math.log(conditional_prob) / information_content
                expected[term] = max(disclosure, expected.get(term, disclosure))
    docs_df = corpus.make_dataframe(spark, list(enumerate(texts)))
    risky_terms_df = find_risky_terms(
        docs_df, RedactionPolicy(max_disclosure=-math.inf)
    )
    assert dict(risky_terms_df.collect()) == pytest.approx(expected)


def test_long_character_runs_and_duplicates_cause_no_false_positives(spark):
    runs = ["7" * 300_000, "a" * 300_000 + " @", "1-" * 100_000, "+1" + " " * 200_000]
    rows = list(
        enumerate(
            [*runs, *["Unheard words by a@b.example"] * 30, "a@b" + ".c" * 50_000]
        )
    )
    expected = [*runs, *["Unheard words by [EMAIL]"] * 30, "[EMAIL]"]
    sanitised_df = find_personal_data(corpus.make_dataframe(spark, rows)).select(
        "doc_id", "sanitised"
    )
    assert_same(sanitised_df, list(enumerate(expected)))


def test_empty_input(spark):
    assert sanitise(corpus.make_dataframe(spark, [])).isEmpty()


def test_personal_data_report_matches_reference_without_python_udfs(
    spark, small_dir, capsys
):
    report_df = queries.personal_data_report(spark, small_dir)
    rows_by_id = {row["doc_id"]: row for row in collect_rows(report_df)}
    for document in table_rows(small_dir, "documents"):
        row, spans = rows_by_id.pop(document["doc_id"]), entities(document["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(
            row[f"n_{k}"] == sum(span[0] == k for span in spans)
            for k in REFERENCE_PATTERNS
        )
        assert set(span_strings) <= set(row["spans"].split(",")) and bool(
            span_strings
        ) == bool(row["spans"])
    report_df.explain()
    assert not rows_by_id and not re.search(
        "Python|Arrow|Pandas", capsys.readouterr().out
    )
