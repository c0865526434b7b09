"""Test the report queries on the sample tables against pure-Python reference implementations."""

import html
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from tariffloom.llm import byte_pairs, licences, manifest, queries
from tariffloom.llm.__main__ import main
from tariffloom.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpora import ascii_lower, to_sorted_tuples, split_words
from tests.llm.test_manifest import leaf_of, proofs_by_brute_force
from tests.llm.test_near_duplicates import groups_by_brute_force
from tests.llm.test_personal_data import BASE_RULES, base_spans_by_brute_force
from tests.llm.test_ppm import tokenize
from tests.llm.test_quality import metrics_by_brute_force
from tests.llm.test_repeats import removed_by_brute_force
from tests.llm.test_spelling import (
    count_frequent_words,
    extract_letter_runs,
    variants_by_brute_force,
)
from tests.support.query_plans import assert_scalable, get_physical_plan


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture
def report(spark, sample_dir):
    def run_query(query):
        result_df = query(spark, sample_dir)
        assert_scalable(result_df)
        return result_df.collect()

    return run_query


def digest(data: bytes | str) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_language_model_scores(report, texts):
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - held_out_ids for token in tokenize(texts[i])
    )
    total_tokens = counts.total()
    rows = report(queries.language_model_scores)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        frequencies = [counts[token] for token in tokenize(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(frequencies),
            sum(map(bool, frequencies)),
            total_tokens,
        )
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in frequencies
        )
        assert row.base_score == pytest.approx(base_score) and row.score < 0


def test_packed_sequences(report, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start // 4096, start, len(chunk), checksum))
    rows = report(queries.packed_sequences)
    sequence_lengths = defaultdict(int)
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    for row in rows:
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= 1.002 * sum(sequence_lengths.values()) / 4096 + 1
    )


def test_repeated_byte_report(report, texts):
    expected = removed_by_brute_force([text.encode() for text in texts.values()], 200)
    assert to_sorted_tuples(report(queries.repeated_byte_report)) == to_sorted_tuples(
        (i, n_bytes, n_removed, len(spans), digest(bytes(remaining)))
        for i, (n_bytes, n_removed, spans, remaining) in zip(texts, expected)
    )


def test_repeated_word_report(report, texts):
    expected = removed_by_brute_force(
        [tuple(split_words(text)) for text in texts.values()], 35
    )
    assert to_sorted_tuples(report(queries.repeated_word_report)) == to_sorted_tuples(
        (i, n_words, n_removed, digest(" ".join(remaining)))
        for i, (n_words, n_removed, _, remaining) in zip(texts, expected)
    )


def test_quality_verdicts_via_cli(spark, sample_dir, texts, tmp_path):
    main(["quality_verdicts", "--input", sample_dir, "--output", str(tmp_path)])
    rows = spark.read.parquet(f"{tmp_path}/quality_verdicts").collect()
    assert to_sorted_tuples(row[:7] for row in rows) == to_sorted_tuples(
        (i, *metrics_by_brute_force(text)) for i, text in texts.items()
    )


def test_byte_pair_round_trip(report, texts):
    ranks = byte_pairs.read_ranks(resolve_tokenizer_path(queries.BYTE_PAIR_RANKS))
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    assert to_sorted_tuples(report(queries.byte_pair_round_trip)) == to_sorted_tuples(
        (i, len(ids), digest(",".join(map(str, ids))), digest(texts[i]))
        for i, ids in zip(
            texts, map(reference_encoding.encode_ordinary, texts.values())
        )
    )


def test_near_duplicate_report(report, texts):
    expected = groups_by_brute_force(list(texts.items()), 85)
    assert to_sorted_tuples(report(queries.near_duplicate_report)) == to_sorted_tuples(
        expected
    )


def test_page_articles(report, sample_dir):
    def extract_article_text(page_html):
        article_html = "".join(
            re.findall("<article>(.*)</article>", page_html or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<.*?>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    assert to_sorted_tuples(report(queries.page_articles)) == to_sorted_tuples(
        (*e, len(e[2])) for e in expected
    )


def test_licence_report(spark, sample_dir, report, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2"}
    phrases["cc by nc"] = "cc-by-nc"
    for row in report(queries.licence_report):
        words = re.findall(licences.WORD_PATTERN, ascii_lower(texts[row.doc_id]))
        matches = {
            i: label
            for phrase, label in phrases.items()
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + phrase.count(" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        position_bounds = (min(matches, default=None), max(matches, default=None))
        assert row[1:6] == (len(words), len(matches), *position_bounds, labels)
        assert set(matches.values()) <= set(row.labels.split(","))
        assert row.score == bool(row.labels)
    plan = get_physical_plan(queries.licence_report(spark, sample_dir))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_manifest_proofs(report, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=list(manifest.FIELDS)
    )
    expected = proofs_by_brute_force([tuple(row.values()) for row in table.to_pylist()])
    actual = [
        (*row[:5], list(map(tuple, row.proof)))
        for row in report(queries.manifest_proofs)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row[:2], leaf_of(row), *rest) for row, *rest in expected
    )


def test_personal_data_report(report, texts):
    rows = report(queries.personal_data_report)
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        base_spans = base_spans_by_brute_force(texts[row.doc_id])
        kind_counts, serialized_spans = Counter(span[0] for span in base_spans), [
            ":".join(map(str, s)) for s in base_spans
        ]
        assert row[1:6] == (
            *(kind_counts[kind] for kind in BASE_RULES),
            digest(",".join(serialized_spans)),
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_spelling_variants(report, texts):
    counts = count_frequent_words(
        word for text in texts.values() for word in extract_letter_runs(text)
    )
    assert sorted(report(queries.spelling_variants)) == sorted(
        variants_by_brute_force(counts)
    )
