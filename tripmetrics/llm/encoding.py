"""Encode texts as token ids using a ``tokenizers`` file, with a per-task cache to avoid re-encoding words."""

import codecs
import itertools
import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmetrics.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary,
    lengths_to_offsets,
    sum_segments,
    slice_batches,
)
from tripmetrics.llm.corpus import broadcast_model, select_texts

_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 16 << 20
_CHUNKS_PER_CALL = 2048

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Latin, Greek or Cyrillic letters with an optional leading space. The byte-level pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"
# A byte-level vocabulary maps printable Latin-1 bytes to themselves and all others to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and only chunks missing from
    the task's cache are encoded. Texts are encoded whole for other tokenizers, or if they contain an added token.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.byte_level = config["normalizer"] is None and (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                pre_tokenizer.get("add_prefix_space"),
            )
            == ("ByteLevel", True, False)
        )
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.merges_plain_words = self.byte_level and not any(
            re.fullmatch(r" ?\w*", t) for t in self.added_tokens
        )
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, lengths = from_binary(texts)
        offsets = lengths_to_offsets(lengths)
        is_chunk_start = _find_word_boundaries(data) & np.repeat(
            self._may_cut(texts), lengths
        )
        is_chunk_start[offsets[:-1][lengths > 0]] = True
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunks = to_binary_array(
            data, np.diff(chunk_starts, append=len(data))
        ).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        counts = sum_segments(
            pc.list_value_length(ids).to_numpy(),
            np.diff(np.searchsorted(chunk_starts, offsets)),
        )
        return ids.flatten().to_numpy(), counts

    def _may_cut(self, texts: pa.Array) -> np.ndarray:
        can_split = np.full(len(texts), self.byte_level)
        for token in self.added_tokens:
            can_split &= ~pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        return can_split

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self.known.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self.known, self.known_ids = (
                self.known[: len(self.known) // 2],
                self.known_ids[: len(self.known) // 2],
            )
        cache_indices = pc.index_in(chunks, self.known).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            chunks.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self.merges_plain_words
        plain_words = chunks.take(misses[is_plain])
        others = chunks.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self.known
        ) + np.arange(len(misses))
        self.known = pa.concat_arrays([self.known, plain_words, others])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._merge_each(plain_words), self._encode_each(others)]
        )
        return self.known_ids.take(cache_indices)

    def _merge_each(self, words: pa.Array) -> pa.ListArray:
        """Pass words that need no pre-tokenization directly to the model, avoiding most of the per-call overhead."""
        byte_level_words = pc.binary_join(to_list_array(words, [len(words)]), b"|")[
            0
        ].as_py()
        byte_level_words = codecs.charmap_decode(
            byte_level_words, "strict", _BYTE_ALPHABET
        )[0].split("|")[: len(words)]
        return _to_id_list_array(
            [token.id for token in tokens]
            for tokens in map(self.tokenizer.model.tokenize, byte_level_words)
        )

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        batches = itertools.batched(
            chunks.cast(pa.string()).to_numpy(zero_copy_only=False), _CHUNKS_PER_CALL
        )
        encoded = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return _to_id_list_array(
            encoding.ids for encodings in encoded for encoding in encodings
        )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.uint32())
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits, regardless of context."""
    is_space = (data == ord(" ")) | (data == ord("\n"))
    ends_non_space = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = _IS_LETTER[data]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (ends_non_space[:-1] & is_space[1:]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_boundary[1:] |= is_boundary[:-1] & (data[:-1] == ord("\n")) & is_letter[1:]
    return is_boundary


def map_encoded(
    docs: DataFrame,
    tokenizer_path: str,
    build_batch: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize documents and map each batch to output rows with ``build_batch(doc_ids, ids, counts)``.

    Bytes that are not valid UTF-8 are encoded as the replacement character.
    """
    tokenizer_broadcast = broadcast_model(docs, Path(tokenizer_path).read_text("utf-8"))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            yield build_batch(batch["doc_id"], *encoder.encode(batch["text"]))

    return (
        select_texts(docs)
        .select("doc_id", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(encode_partition, schema)
    )
