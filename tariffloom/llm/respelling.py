"""Normalize spelling by replacing each variant with the root of its group.

The variant table grows with the vocabulary, so no task loads all of it. A fixed-limit Bloom filter
selects candidate words during the scan. Only those candidates are joined to the groups, and each
text then receives the replacements for its own words.
"""

import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.shards import map_batches
from tariffloom.llm.spelling import LETTER_PATTERN, MIN_WORD_LENGTH, extract_words
from tariffloom.llm.texts import chunks, id_and_text_columns
from tariffloom.operators.key_filters import build_bloom_filter
from tariffloom.operators.relational import join_skewed_lookup
from tariffloom.sources.workspace import materialize

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def respell(
    docs: DataFrame, groups: DataFrame, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Replace variants with their roots, returning ``doc_id``, ``text`` and the count ``n_respelt``.

    ``groups`` has one row per ``word`` with its ``root``, as returned by ``group_variants``. A rare
    word can be correct even if it is close to a common one, so filter the groups as strictly as the
    corpus requires.

    Only whole words of at least ``min_length`` letters are replaced. All-caps and initial capitals
    are preserved for ASCII letters. Null texts become empty, texts are never truncated, and other
    columns are ignored. Ids may be null or non-unique, and duplicate rows are preserved.
    """
    variants = materialize(
        groups.where("word != root").select("word", "root"), "variants"
    )
    # Hash collisions are safe: colliding texts share a replacement list, but each applies only its own.
    texts = docs.select(id_and_text_columns()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    words = extract_words(texts.selectExpr("text_hash AS doc_id", "text"), min_length)
    candidates = words.where(build_bloom_filter(variants.select("word"))).distinct()
    replacements = (
        join_skewed_lookup(candidates, variants, ["word"])
        .groupBy(F.col("doc_id").alias("text_hash"))
        .agg(F.collect_list(F.array("word", "root")).alias("roots"))
    )
    pattern = re.compile(f"{LETTER_PATTERN}{{{min_length},}}")

    def respell_batches(batches):
        for chunk in chunks(batches):
            rows = zip(
                chunk["text"].to_pylist(), chunk["roots"].to_pylist(), strict=True
            )
            new_texts, counts = zip(
                *(
                    _respell_text(text, dict(roots or ()), pattern)
                    for text, roots in rows
                )
            )
            yield {"doc_id": chunk["doc_id"], "text": new_texts, "n_respelt": counts}

    joined = join_skewed_lookup(texts, replacements, ["text_hash"], "left")
    sanitized = joined.selectExpr("doc_id", "make_valid_utf8(text) AS text", "roots")
    return map_batches(
        sanitized, respell_batches, "doc_id long, text string, n_respelt long"
    )


def _respell_text(
    text: str, roots: dict[str, str], pattern: re.Pattern
) -> tuple[str, int]:
    segments, last_end = [], 0
    for match in pattern.finditer(text) if roots else ():
        if root := roots.get(match[0].translate(_TO_LOWER)):
            segments.append(
                text[last_end : match.start()] + _match_case(match[0], root)
            )
            last_end = match.end()
    return "".join(segments) + text[last_end:], len(segments)


def _match_case(word: str, root: str) -> str:
    num_upper = len(root) if word.isupper() else int(word[0].isupper())
    return root[:num_upper].translate(_TO_UPPER) + root[num_upper:]
