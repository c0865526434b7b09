"""Tests that the licence scan matches a brute-force search and detects edited grants."""

import math
import random
import re
from itertools import pairwise

from tariffloom.llm import licences
from tariffloom.llm.licence_templates import GRANT_TEMPLATES, TEMPLATES
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
)


def scan_licences(spark, rows):
    docs = make_documents_df(spark, rows)
    return licences.scan(docs, licences.inverse_document_frequencies(docs))


def extract_words(text):
    return re.findall(licences.WORD_PATTERN, ascii_lower(text))


def test_finds_all_phrase_occurrences_without_false_positives(spark):
    rng = random.Random(3)
    parts = [
        "under the",
        "MIT",
        "license.",
        "Apache-License",
        "version",
        "2",
        "20",
        "CC",
        "by_NC",
    ]
    parts += ["é", "cc by", "licenseé", "\n"]
    rows = [
        (i, " ".join(rng.choices(parts, k=400))) for i in range(30)
    ] + make_edge_case_rows()
    rows += [(30, "cc by nc"), (31, "by nc"), (32, "under the MİT license")]
    phrases = [
        (n, extract_words(t.text))
        for n, t in enumerate(TEMPLATES)
        if t.min_coverage == 1
    ]

    def find_occurrences(words):
        return [
            (i, n)
            for i in range(len(words))
            for n, p in phrases
            if words[i : i + len(p)] == p
        ]

    expected = [
        (i, len(extract_words(text)), find_occurrences(extract_words(text)))
        for i, text in rows
    ]
    assert sum(len(row[2]) for row in expected) > 50
    result_df = scan_licences(spark, rows)
    actual = [
        (i, n, [(m.start, m.template) for m in matches])
        for i, n, matches in result_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_grant_matching_tolerates_edits_except_in_key_phrases(spark):
    mit = GRANT_TEMPLATES[0].text
    bsd = GRANT_TEMPLATES[1].text
    texts = [
        f"{prose(1, 50)} {mit}",
        mit.replace("this software", "the fine program"),
        mit.replace("without restriction", "with restrictions"),
        bsd.replace("are permitted", "are not permitted"),
        " ".join(reversed(bsd.split())),
        *(template.text for template in GRANT_TEMPLATES),
    ]
    actual = scan_licences(spark, list(enumerate(texts))).orderBy("doc_id").collect()
    labels = [{match.label for match in row.matches} for row in actual]
    assert labels == [
        {"mit"},
        {"mit"},
        set(),
        set(),
        set(),
        *({t.label} for t in GRANT_TEMPLATES),
    ]
    assert (actual[0].matches[0].start, actual[0].matches[0].score) == (50, 1)
    assert 0.8 <= actual[1].matches[0].score < 1


def test_labels_common_licence_names(spark):
    expected = {
        "MIT License": {"mit"},
        "an Apache 2.0 license": {"apache-2"},
        "GPLv3": {"gpl-3"},
        "(CC BY 3.0)": {"cc-by"},
        "CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
        "CC BY-NC-ND": {"cc-by-nc", "cc-by-nc-nd"},
        "MIT has a license for Apache 2.4": set(),
    }
    actual = scan_licences(spark, list(enumerate(expected))).orderBy("doc_id").collect()
    assert [{match.label for match in row.matches} for row in actual] == list(
        expected.values()
    )


def test_edited_grant_scores_match_brute_force_search(spark):
    rng, rows = random.Random(4), []
    for template in GRANT_TEMPLATES * 8:
        edits = [
            ([word], ["other"], [word, "more"], [])
            for word in extract_words(template.text)
        ]
        words = [
            word for choices in edits for word in rng.choices(choices, [50, 2, 1, 1])[0]
        ]
        rows.append(
            (len(rows), f"{prose(len(rows), 20)} {' '.join(words)} {prose(1, 20)}")
        )

    def compute_best_score(words, template):
        template_words = extract_words(template.text)
        slack = math.ceil(len(template_words) / 5)
        bigrams = set(pairwise(template_words))
        scores = [0]
        for start in range(len(words)):
            window = words[start : start + len(template_words) + 2 * slack]
            text = f" {' '.join(window)} "
            if all(
                f" {' '.join(extract_words(phrase))} " in text
                for phrase in template.key_phrases
            ):
                scores.append(len(bigrams & set(pairwise(window))) / len(bigrams))
        return max(scores)

    scores = {
        (i, t): compute_best_score(extract_words(text), t)
        for i, text in rows
        for t in GRANT_TEMPLATES
    }
    expected = {key: score for key, score in scores.items() if score >= 0.8}
    actual = {
        (row.doc_id, TEMPLATES[match.template]): match.score
        for row in scan_licences(spark, rows).collect()
        for match in sorted(row.matches, key=lambda match: match.score)
        if TEMPLATES[match.template] in GRANT_TEMPLATES
    }
    assert actual == expected and sum(score < 1 for score in expected.values()) > 15


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(spark, []).count() == 0
