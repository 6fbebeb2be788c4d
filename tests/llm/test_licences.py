"""Tests for licence detection and inheritance. All files and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.llm.licence_templates import TEMPLATES, template_rows
from moodwire.llm.licences import recognise, scan_licences
from tests.llm import corpus
from tests.rows import assert_same

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
MIT = f"Copyright 2020 Ada Example. All rights reserved.\n\n{textwrap.fill(TEMPLATES['MIT'][2])}"
GPL = "This work is licensed under the GNU General Public License, version 3."


def header(notice):
    return textwrap.indent(textwrap.fill(notice), "# ") + "\n#\nimport os\n"


def test_resolves_licence_from_notice_or_nearest_licence_file(spark):
    cases = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
        ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
        ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
        ("./a//deep/er/empty.py", "", "MIT", "a/LICENSE"),
        ("a/own.py", header(TEMPLATES["Apache-2.0"][1]), "Apache-2.0", "a/own.py"),
        (
            "a/tag.c",
            "// SPDX-License-Identifier: MPL-2.0\nint x;",
            "MPL-2.0",
            "a/tag.c",
        ),
        ("a/lib/COPYING", header(TEMPLATES["GPL-2.0"][2]), "GPL-2.0", "a/lib/COPYING"),
        ("a/lib/x/null.c", None, "GPL-2.0", "a/lib/COPYING"),
        ("a/library/license.py", "def check_license(): pass", "MIT", "a/LICENSE"),
        ("a/odd/Licence.txt", "Ask us first.", None, "a/odd/Licence.txt"),
        ("a/odd/file", "text", None, "a/odd/Licence.txt"),
        ("b/LICENSE-2", "Licensed under the ISC License.", "ISC", "b/LICENSE-2"),
        ("b/LICENSE-1", "Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0", "b/LICENSE-1"),
        ("b/tied", "text", "CC-BY-SA-4.0", "b/LICENSE-1"),
        ("ab/news", "My driving license has expired.", None, None),
        (
            "big",
            f"{corpus.make_text(1, 50_000)}. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "big",
        ),
        (
            "closed",
            "x\nAll rights reserved.",
            "LicenseRef-All-Rights-Reserved",
            "closed",
        ),
        (None, GPL, "GPL-3.0", None),
        (None, None, None, None),
    ]
    licences_df = scan_licences(
        corpus.make_dataframe(
            spark, [(None, *case[:2]) for case in cases], FILES_SCHEMA
        )
    )
    assert_same(
        licences_df.select("path", "licence", "declared_in"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_similarity_matches_reference_tfidf_cosine(spark):
    def tokenize(text):
        return re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())

    licence_terms = {
        (licence, term) for licence, text in template_rows() for term in tokenize(text)
    }
    doc_freq = Counter(term for _, term in licence_terms)

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(term_freq))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, term_freq in Counter(tokenize(text)).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def get_best_match(text):
        similarities = [
            (
                licence,
                sum(
                    weight * compute_tfidf(template)[term]
                    for term, weight in compute_tfidf(text).items()
                ),
            )
            for licence, template in template_rows()
        ]
        return max(similarities, key=lambda pair: pair[1])

    texts = [
        "Apache License 2.0, see the license file",
        "GNU Affero license version 3 or later",
    ]
    passages_df = create_small_dataframe(
        spark, [[text] for text in texts], "text STRING"
    )
    matches_df = recognise(passages_df, min_similarity=0)
    assert_same(
        matches_df.drop("passage"),
        [get_best_match(text) for text in texts],
        tolerance=1e-7,
    )


def test_inherits_root_licence_with_custom_templates(spark):
    rows = [("House", "house rules apply"), (None, "x")]
    templates_df = create_small_dataframe(spark, rows, "licence STRING, text STRING")
    files_df = corpus.make_dataframe(
        spark, [(1, "LICENSE.md", "House rules apply!"), (2, "x/y", MIT)], FILES_SCHEMA
    )
    licences_df = scan_licences(files_df, templates_df)
    assert_same(licences_df.select("licence", "similarity"), [("House", 1.0)] * 2)


def test_custom_template_matches_notice_without_keyword(spark):
    templates_df = create_small_dataframe(
        spark, [("House", "house rules apply")], "licence STRING, text STRING"
    )
    files_df = corpus.make_dataframe(
        spark, [(1, "x.py", header("House rules apply."))], FILES_SCHEMA
    )
    assert_same(
        scan_licences(files_df, templates_df).select("licence", "similarity"),
        [("House", 1.0)],
    )


def test_scan_matches_exhaustive_passage_scoring(spark):
    # Synthetic notices with line wrapping or with words dropped, repeated and added.
    rng = random.Random(1)
    texts = [
        "# All rights\n# reserved.",
        TEMPLATES["Unlicense"][0].replace(" domain", "\ndomain"),
    ]
    for n, (_, template) in enumerate(template_rows() * 5):
        sampled_words = [
            word
            for word in template.lower().split()
            for _ in range(rng.choice([0, 1, 1, 3]))
        ]
        texts.append(" ".join([*sampled_words, *corpus.words(n, rng.randrange(12))]))
    files_df = corpus.make_dataframe(
        spark, [(n, f"{n}.py", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    scored_df = files_df.join(
        recognise(files_df), F.md5("text") == F.col("passage"), "left"
    )
    columns = ["doc_id", "licence", "similarity"]
    expected = sorted(map(tuple, scored_df.select(columns).collect()))
    assert expected[:2] == [
        (0, "LicenseRef-All-Rights-Reserved", 1.0),
        (1, "Unlicense", 1.0),
    ]
    assert_same(scan_licences(files_df).select(columns), expected, tolerance=1e-7)


def test_handles_empty_input(spark):
    assert scan_licences(corpus.make_dataframe(spark, [], FILES_SCHEMA)).isEmpty()
