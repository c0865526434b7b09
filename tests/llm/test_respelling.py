"""Test respelling against word-by-word replacement in Python. All texts and typos are synthetic."""

import re

from tariffloom.llm import spelling
from tariffloom.llm.respelling import respell
from tariffloom.session import settings
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    to_sorted_tuples,
)

GROUPS_SCHEMA = "word string, root string"


def test_replaces_whole_words_and_preserves_case(spark):
    roots = [
        ("recieve", "receive"),
        ("receive", "receive"),
        ("Écolles", "Écoles"),
        (None, None),
    ]
    rows = [
        (1, "Recieve,\nRECIEVE or recieve2 😀 but not recieved"),
        (1, "ÉCOLLES Écolles écolles"),
        (None, "receive"),
        (2, None),
    ]
    result_df = respell(
        make_documents_df(spark, rows), spark.createDataFrame(roots, GROUPS_SCHEMA)
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        [
            (1, "Receive,\nRECEIVE or receive2 😀 but not recieved", 3),
            (1, "ÉCOLES Écoles écolles", 2),
            (None, "receive", 0),
            (2, "", 0),
        ]
    )


def test_replaces_only_variants_in_edge_case_documents(spark):
    rows = make_edge_case_rows() + [(1, "Colour; " + "colours " * 5)] * 6
    docs_df = make_documents_df(spark, rows)
    groups_df = spelling.group_variants(
        spelling.count_words(spelling.extract_words(docs_df))
    )
    roots = {row.word: row.root for row in groups_df.collect() if row.form}
    assert roots["colour"] == "colours"

    def get_expected_row(doc_id, text):
        tokens = re.split("([a-zÀ-ÿ]+)", ascii_lower(text))
        return (
            doc_id,
            "".join(roots.get(t, t) for t in tokens),
            sum(t in roots for t in tokens),
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = [
            (i, ascii_lower(text), n)
            for i, text, n in respell(docs_df, groups_df).collect()
        ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        get_expected_row(*row) for row in rows
    )


def test_handles_empty_groups_and_empty_documents(spark):
    empty_groups_df = spark.createDataFrame([], GROUPS_SCHEMA)
    assert respell(
        make_documents_df(spark, [(1, "recieve")]), empty_groups_df
    ).collect() == [(1, "recieve", 0)]
    assert respell(make_documents_df(spark, []), empty_groups_df).collect() == []
