"""Detect licence text using a positional inverted index of each template's rarest words.

Each template's words are ranked by inverse document frequency (IDF) in the corpus, and the top
ones are indexed with their positions. Each occurrence of an indexed word in a document votes for
the offset at which the template would start. Where two votes agree, the surrounding window is
checked for the template's key phrases and scored by its coverage of the template.

Matching uses only row-level SQL expressions. The index size depends only on the templates, and the
only shuffle is for document frequencies, with one count per template word and task.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.licence_templates import TEMPLATES, Template
from tariffloom.llm.texts import id_and_text_columns

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def inverse_document_frequencies(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Return each template word's IDF: ln((documents + 1) / (documents with the word + 1))."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    matched_words = F.array_intersect(_words(), F.lit(vocabulary))
    # Append an empty-string sentinel to every document to get the total document count.
    words_df = docs.select(id_and_text_columns()).select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_counts = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: math.log((doc_counts[""] + 1) / (doc_counts[word] + 1))
        for word in vocabulary
    }


def scan(
    docs: DataFrame, idf: Mapping[str, float], templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and licence ``matches``, ordered by start offset.

    A match has the ``template`` number, its ``label``, the estimated ``start`` word offset, and a
    ``score``: the fraction of the template's bigrams found there. Only ASCII letters are
    lowercased. Null or empty text has no words and no matches.
    """
    postings = _build_postings(templates, idf)
    num_templates = len(templates)
    index_sql = ", ".join(
        f"'{word}', array({', '.join(codes)})" for word, codes in postings.items()
    )
    indexed_words_sql = ", ".join(f"'{word}'" for word in postings)

    # Each vote is encoded as: start offset * num_templates + template number.
    votes_sql = f"""
        sort_array(flatten(transform(words, (word, i) -> IF(
            word IN ({indexed_words_sql}),
            transform(map({index_sql})[word], posting -> i * {num_templates}L + posting),
            array()))))
    """
    candidates_sql = f"""
        transform(
            filter(votes, (v, i) -> v = get(votes, i + 1) AND NOT v <=> get(votes, i - 1)),
            v -> named_struct(
                'start', (v - pmod(v, {num_templates})) DIV {num_templates},
                'wording', array({", ".join(map(_template_to_sql, templates, range(num_templates)))})
                           [CAST(pmod(v, {num_templates}) AS int)]))
    """
    window_start = "greatest(p.start - p.wording.slack, 0)"
    window_length = f"p.start + p.wording.length + p.wording.slack - {window_start}"
    windows_sql = f"""
        transform({candidates_sql}, p -> named_struct(
            'start', p.start, 'wording', p.wording,
            'text', concat_ws(' ', '', slice(words, int({window_start}) + 1, int({window_length})), '')))
    """
    scored_sql = f"""
        transform(
            filter({windows_sql}, s -> forall(s.wording.keys, key -> contains(s.text, key))),
            s -> named_struct(
                'template', s.wording.number, 'label', s.wording.label, 'start', s.start,
                'score', size(filter(s.wording.pairs, pair -> contains(s.text, pair)))
                         / size(s.wording.pairs)))
    """
    min_scores = F.lit([template.min_coverage for template in templates])
    matches = F.filter(
        F.expr(scored_sql), lambda match: match.score >= min_scores[match.template]
    )
    return (
        docs.select(id_and_text_columns())
        .select("doc_id", _words().alias("words"))
        .withColumn("votes", F.expr(votes_sql))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            matches.alias("matches"),
        )
    )


def _words() -> Column:
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _max_word_edits(template: Template) -> int:
    """Return the maximum number of missing or extra words allowed in a match."""
    return math.ceil(len(_tokenize(template.text)) * (1 - template.min_coverage))


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[str]]:
    """Index enough of each template's rarest words that two stay aligned after allowed edits."""
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        words = _tokenize(template.text)
        if not words:
            raise ValueError(f"The template for {template.label} has no words.")
        ranked_positions = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
        # Index a single-word template twice so that it gets the two required votes.
        for pos in (
            ranked_positions[: 2 + 2 * _max_word_edits(template)]
            if len(words) > 1
            else ranked_positions * 2
        ):
            postings[words[pos]].append(str(number - pos * len(templates)))
    return postings


def _template_to_sql(template: Template, number: int) -> str:
    """Render a template as a SQL literal. Words contain no quotes, and the label is hex-encoded."""

    def phrases_to_sql(word_lists):
        literals = dict.fromkeys(f"' {' '.join(words)} '" for words in word_lists)
        return f"CAST(array({', '.join(literals)}) AS array<string>)"

    words = _tokenize(template.text)
    return f"""named_struct(
        'number', {number}, 'label', string(X'{template.label.encode().hex()}'),
        'length', {len(words)}, 'slack', {_max_word_edits(template)},
        'keys', {phrases_to_sql(map(_tokenize, template.key_phrases))},
        'pairs', {phrases_to_sql(pairwise(words) if len(words) > 1 else [words])})"""
