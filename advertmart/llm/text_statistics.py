"""Per-text counts and the ratio features derived from them for use in quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from advertmart.llm import arrays
from advertmart.llm.words import Words, byte_class, in_class

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!",
    "n_stops": ".?",
}
_SHORT_WORD_BYTES = 3
_REPEATED_WINDOW_WORDS = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_CHARACTERS,
)

# Each feature is a ratio of two counts, so that rules apply regardless of text length.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "short_word_share": ("n_short_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNTS``, all 0 for null text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any word trigram that occurs more than once in the text.
    """

    def compute_counts(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunks(
            [pa.record_batch({"text": texts})], "text", arrays.CHUNK_SIZE // 4
        )
        return pa.concat_arrays(
            [_compute_text_counts(chunk["text"]) for chunk in chunks]
        )

    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return F.arrow_udf(compute_counts, schema)(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def features(counts: Column) -> dict[str, Column]:
    """Compute ``FEATURES`` from a ``text_counts`` struct. All are 0 for a text without words."""
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    words = Words.find(data, offsets)
    word_lengths = words.ends - words.starts
    continuation_bytes = arrays.row_counts(data & 0xC0 == 0x80, offsets)

    lines = Words.find(data, offsets, byte_class(set(range(256)) - {ord("\n")}))
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    line_text_indices = arrays.offsets_to_row_indices(lines.offsets)[has_word]
    n_lines = np.bincount(line_text_indices, minlength=len(texts))
    n_distinct_lines = _count_distinct_per_text(
        line_text_indices, lines.codes()[has_word], len(texts)
    )
    is_repeated = _in_repeated_window(words)

    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": arrays.row_sums(word_lengths, words.offsets) - continuation_bytes,
        "n_short_words": arrays.row_sums(
            word_lengths <= _SHORT_WORD_BYTES, words.offsets
        ),
        "n_repeat_words": arrays.row_counts(is_repeated, words.offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
    }
    for name, characters in _COUNTED_CHARACTERS.items():
        counts[name] = arrays.row_counts(
            in_class(data, byte_class(characters.encode())), offsets
        )
    return pa.record_batch(counts).to_struct_array()


def _count_distinct_per_text(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | codes)
    return np.bincount(pairs[arrays.run_start_mask(pairs)] >> 32, minlength=n_texts)


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    Each n-gram's key encodes its text index and words exactly, so there are no hash collisions.
    """
    codes = words.codes()
    starts = words.window_starts(_REPEATED_WINDOW_WORDS)
    keys = arrays.offsets_to_row_indices(words.offsets)[starts]
    base = int(codes.max(initial=0)) + 1
    for offset in range(_REPEATED_WINDOW_WORDS):
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + codes[starts + offset]
    _, ngram_ids, ngram_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(codes), bool)
    covered[
        starts[ngram_counts[ngram_ids] > 1, None] + np.arange(_REPEATED_WINDOW_WORDS)
    ] = True
    return covered
