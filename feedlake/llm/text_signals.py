"""Per-document text statistics used as input signals for the quality rules."""

from __future__ import annotations

import functools
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedlake.llm.columns import expand_struct
from feedlake.llm.tasks import map_chunks, prepare_tasks
from feedlake.llm.words import TokenizedBatch, extend_hash

WINDOW_WORDS = 5

# The most frequent function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by
    der die und den von zu das mit sich des auf für ist im dem nicht
    de la le et les en un du une que est pour qui dans par sur
    el y los del las por con una para se no es al
""".split()

SYMBOL = r"[#*$%&|<>]"
OPENER = r"[\p{Ps}\p{Pi}\"'¿¡]"
LETTERS = r"[\p{L}\p{M}\p{N}]+"
CLOSER = r"[\p{Pe}\p{Pf}\"']"
PLAIN_WORD = rf"^{OPENER}?{LETTERS}([-'’.,]{LETTERS})*{CLOSER}?[.,;:!?]?{CLOSER}?$"
EMPHATIC_WORD = r"[!?]{2}"
SENTENCE_END = rf"[^.!?][.!?。]{CLOSER}?$"

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are one of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text holds twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_sentence_lines": "lines that end like a sentence",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_echo_words": "words that equal the word before",
    "n_stop_words": "function words",
    "n_plain_words": "words of letters or digits with no more than ordinary punctuation",
    "n_upper_words": "words of two or more characters whose letters are all capitals",
    "n_emphatic_words": "words with doubled exclamation or question marks",
}


def measure(
    docs: DataFrame, text: str = "text", stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add or replace the ``SIGNALS`` columns, computed over each full text without a shuffle.

    All signals are zero for null and empty texts. Each row, including duplicates, is processed
    independently, so empty input produces empty output.
    """
    prepare_tasks(docs.sparkSession)
    compute_signals = functools.partial(
        _compute_signals_batch, stop_words=sorted(stop_words)
    )
    return expand_struct(
        docs,
        map_chunks(
            compute_signals, text, ", ".join(f"{name} long" for name in SIGNALS)
        ),
    )


def _compute_signals_batch(texts: pa.Array, stop_words: list[str]) -> pa.Array:
    words = TokenizedBatch(texts)
    counts = {
        "n_words": words.counts,
        **_word_form_counts(words, stop_words),
        **_repetition_counts(words),
        **_line_counts(texts),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in SIGNALS], list(SIGNALS)
    )


def _word_form_counts(
    words: TokenizedBatch, stop_words: list[str]
) -> dict[str, np.ndarray]:
    vocab = words.distinct
    vocab_signals = {
        "word_chars": pc.utf8_length(vocab),
        "n_symbols": pc.count_substring_regex(vocab, SYMBOL),
        "n_stop_words": pc.is_in(
            pc.utf8_lower(vocab), pa.array(stop_words, vocab.type)
        ),
        "n_plain_words": pc.match_substring_regex(vocab, PLAIN_WORD),
        "n_upper_words": pc.and_(
            pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 1)
        ),
        "n_emphatic_words": pc.match_substring_regex(vocab, EMPHATIC_WORD),
    }
    return {
        name: words.total(np.asarray(values)[words.codes])
        for name, values in vocab_signals.items()
    }


def _repetition_counts(words: TokenizedBatch) -> dict[str, np.ndarray]:
    starts, ngram_hashes = words.windows(words.codes, WINDOW_WORDS)
    doc_ngram_keys = extend_hash(ngram_hashes, words.owners[starts])
    _, inverse, ngram_counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[ngram_counts[inverse] > 1, None] + np.arange(WINDOW_WORDS)] = (
        True
    )

    doc_word_keys = words.owners << 32 | words.codes
    distinct_keys, term_freqs = np.unique(doc_word_keys, return_counts=True)
    max_term_freqs = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_term_freqs, distinct_keys >> 32, term_freqs)
    return {
        "n_repeat_words": words.total(is_repeated),
        "n_distinct_words": np.bincount(
            distinct_keys >> 32, minlength=len(max_term_freqs)
        ),
        "n_top_word": max_term_freqs,
        "n_echo_words": words.total(np.diff(doc_word_keys, prepend=-1) == 0),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_doc.flatten()
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    trimmed = pc.ascii_rtrim_whitespace(lines)
    is_nonblank = np.asarray(pc.binary_length(trimmed)) > 0
    distinct_keys = np.unique(
        (doc_indices << 32 | lines.dictionary_encode().indices.to_numpy())[is_nonblank]
    )
    count_per_doc = functools.partial(np.bincount, minlength=len(texts))
    return {
        "n_lines": count_per_doc(doc_indices[is_nonblank]),
        "n_dup_lines": count_per_doc(doc_indices[is_nonblank])
        - count_per_doc(distinct_keys >> 32),
        "n_sentence_lines": count_per_doc(
            doc_indices[np.asarray(pc.match_substring_regex(trimmed, SENTENCE_END))]
        ),
    }
