"""Tokenize documents and split their token ids into pieces of bounded length."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bounceback.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
)
from bounceback.llm.broadcasts import broadcast_object
from bounceback.llm.texts import Words, from_raw_bytes, map_texts, to_raw_bytes

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")

_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 512

# A tokenizer is treated as whitespace-insensitive if it encodes these the same whole and per word.
_PROBE_TEXTS = (
    " It's  a\ttest,\r\n\nisn't\vit ?\f1 23 e ́ ΟΔΟΣ of the 語 ",
    "a b",
    "a\nb",
)

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


class TextEncoder:
    """A tokenizer wrapper that caches ids per distinct word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def works_by_word(self) -> bool:
        """Whether encoding word by word produces the same ids as encoding the whole text."""
        probes = pa.array(_PROBE_TEXTS)
        return all(map(np.array_equal, self._by_word(probes), self._by_text(probes)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, with no special tokens added, and each text's offset."""
        return self._by_word(texts) if self.works_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [
            np.array(encode(text, add_special_tokens=False).ids, ID)
            for text in texts.tolist()
        ]
        return np.concatenate(ids), counts_to_offsets(list(map(len, ids)))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        dict_array = words.strings().dictionary_encode()
        data, offsets = to_raw_bytes(
            self._ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return data.view(ID), offsets[words.offsets] // ID.itemsize

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's ids, encoding cache misses and storing them until the cache is full."""
        is_hit = pc.is_in(self._known_words, vocabulary)
        cached_words = self._known_words.filter(is_hit)
        cached_ids = self._known_ids.filter(is_hit)
        new_words = vocabulary.filter(pc.invert(pc.is_in(vocabulary, cached_words)))
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._tokenized(new_words.slice(start, _WORDS_PER_CALL).tolist())
            for start in batch_starts
        ]
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        indices = pc.index_in(vocabulary, pa.concat_arrays([cached_words, new_words]))
        return pa.concat_arrays([cached_ids, *new_ids]).take(indices)

    def _tokenized(self, words: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return _ids_to_binary(np.array(encoded.ids, ID), counts)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, piece_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``piece_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Only a document's last piece can be shorter. A null or empty text produces one piece
    containing only ``end_id``. The tokenizer's JSON file is read on the driver and broadcast.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers keep broadcast values between tasks, so the encoder's word cache is reused too.
    encoder = broadcast_object(documents.sparkSession, TextEncoder(tokenizer_json))

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // piece_length)
        piece_indices = concat_ranges(0, piece_counts)
        starts = piece_indices * piece_length
        lengths = np.minimum(
            np.repeat(token_counts, piece_counts) - starts, piece_length
        )
        packed_ids = _ids_to_binary(np.insert(ids, offsets[1:], end_id), lengths)
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=starts,
            length=lengths,
            ids=packed_ids,
        )
        return to_list_array(pieces, piece_counts)

    pieces = map_texts(encode_and_split, "text", _PIECES_SCHEMA)
    return documents.select("doc_id", F.inline_outer(pieces))


def _ids_to_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return from_raw_bytes(ids, counts_to_offsets(counts) * ID.itemsize, pa.binary())
