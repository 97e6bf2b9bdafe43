"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once per task."""

import json
import os
import re
import string
import zlib
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from advertmart.llm import arrays
from advertmart.llm.words import Words, byte_class, in_class, lower_ascii

# Pipeline of a tokenizer that ignores case and whitespace and splits punctuation after a letter.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words made of lowercase letters, which that pipeline neither modifies nor splits.
_PLAIN_WORD = "^[a-zß-öø-ÿα-ωа-я]+$"
# UTF-8 lead bytes of U+0300 to U+037F.
_COMBINING_ACCENTS = (b"\xcc", b"\xcd")
# Byte-level vocabularies map these bytes, in order, to the characters starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLINGS = [
    (
        0x100 + _UNPRINTABLE_BYTES.index(byte)
        if byte > 0x20 and byte in _UNPRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]

_CHUNK_BYTES = 2 << 20
_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 512


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer JSON so that executors do not need a local copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with no truncation or padding, single-threaded as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def compute_id_checksums(ids: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list of token ids, serialised as little-endian uint32."""
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    offsets = arrays.lengths_to_offsets(ids.value_lengths().to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )


def encode_batches(
    batches: arrays.Batches, tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``ids``: its token ids with no special tokens added, then ``end_id``."""
    encoder = None
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        encoder = encoder or _CachingEncoder(tokenizer_json, end_id)
        yield chunk.drop_columns("text").append_column(
            "ids", encoder.encode(chunk["text"])
        )
    # The Python worker is reused, and Arrow's pool would otherwise retain this task's peak memory.
    del encoder
    pa.default_memory_pool().release_unused()


class _CachingEncoder:
    """Produces the same ids as ``tokenizers``, cached per word if words encode independently.

    ``words`` and ``ids`` form the cache. Its first entry maps the empty word to ``end_id``.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.end_id = end_id
        self.words = pa.array([b""], pa.large_binary())
        self.ids = pa.array([[end_id]], pa.list_(pa.int32()))
        config = json.loads(tokenizer_json)
        self.is_wordwise = _encodes_words_independently(config)
        if self.is_wordwise:
            self.added = [
                token["content"].lower().encode() for token in config["added_tokens"]
            ]
            self.letters = byte_class(string.ascii_letters.encode())
            self.marks = byte_class(
                set(string.punctuation.encode()) - set(b"".join(self.added))
            )
            vocab = config["model"]["vocab"]
            suffix = config["model"]["end_of_word_suffix"]
            self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends_word[
                [vocab[token] for token in vocab if token.endswith(suffix)]
            ] = True
            self.bare_model = Tokenizer(self.tokenizer.model)
            self.bare_model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.is_wordwise:
            encoded = self._library_ids(texts.cast(pa.large_binary()).to_pylist())
            return pa.array([[*ids, self.end_id] for ids in encoded], self.ids.type)
        words = self._words_of(texts)
        cache_indices = np.insert(
            self._remember(words.to_arrow()), words.offsets[1:], 0
        )
        ids_by_word = self.ids.take(cache_indices)
        text_offsets = ids_by_word.offsets.to_numpy()[
            words.offsets + np.arange(len(texts) + 1)
        ]
        return arrays.list_array(ids_by_word.values, text_offsets)

    def _words_of(self, texts: pa.Array) -> Words:
        """Lowercase and split off punctuation to get fewer distinct words with the same ids.

        Lowercasing is skipped if added tokens or combining accents occur, as case affects both.
        """
        data, offsets = arrays.flatten_bytes(texts)
        lowered = lower_ascii(data)
        if not any(
            pattern in lowered.tobytes()
            for pattern in (*self.added, *_COMBINING_ACCENTS)
        ):
            data = lowered
        before_punct = (
            in_class(data, self.letters)[:-1] & in_class(data, self.marks)[1:]
        )
        return Words.find(data, offsets, cuts=np.flatnonzero(before_punct) + 1)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``words``, and return the cache index of every word."""
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            half = (len(self.words) + 1) // 2
            self.words, self.ids = self.words[:half], self.ids[:half]
        encoded = words.dictionary_encode()
        codes = pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        slots = np.zeros(len(encoded.dictionary), np.int32)
        slots[codes[codes >= 0]] = np.flatnonzero(codes >= 0)

        misses = np.flatnonzero(slots == 0)
        texts = encoded.dictionary.take(misses).cast(pa.large_string())
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        slots[misses[np.argsort(~is_plain, kind="stable")]] = len(
            self.words
        ) + np.arange(len(misses))
        plain = encoded.dictionary.take(misses[is_plain])
        others = encoded.dictionary.take(misses[~is_plain])
        plain_ids = map(self._plain_ids, batched(plain.to_pylist(), _WORDS_PER_CALL))
        other_ids = pa.array(self._library_ids(others.to_pylist()), self.ids.type)
        self.words = pa.concat_arrays([self.words, plain, others])
        self.ids = pa.concat_arrays([self.ids, *plain_ids, other_ids])
        return slots[encoded.indices.to_numpy()]

    def _plain_ids(self, words: tuple[bytes, ...]) -> pa.Array:
        """Encode plain words in one direct model call, and split the ids at end-of-word tokens."""
        byte_level_text = b" ".join(words).decode("latin-1").translate(_BYTE_SPELLINGS)
        ids = np.array(
            self.bare_model.encode_batch_fast([byte_level_text])[0].ids, np.int32
        )
        return arrays.list_array(
            ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        )

    def _library_ids(self, texts: list[bytes]) -> list[list[int]]:
        strings = [text.decode() for text in texts]
        return [
            e.ids
            for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]


def _encodes_words_independently(config: dict) -> bool:
    """Return whether a text's token ids are the concatenation of its words' token ids."""

    def is_standalone(token: dict) -> bool:
        is_non_alpha_ascii = (
            re.fullmatch("[!-~]+", token["content"]) and not token["content"].isalpha()
        )
        return is_non_alpha_ascii and not (token["normalized"] or token["single_word"])

    model = config["model"]
    suffix = config["model"].get("end_of_word_suffix")
    return bool(
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORDWISE_SPLITTERS
        and suffix
        and not model.get("dropout")
        and all(
            f"{chr(code)}{suffix}" in model["vocab"] for code in _BYTE_SPELLINGS[0x21:]
        )
        and all(map(is_standalone, config["added_tokens"]))
    )
