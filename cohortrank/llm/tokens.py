"""Batch-encode texts to token ids using a ``tokenizers`` definition file."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortrank.llm.batches import lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Amount of text to pass to an encoder per call.
BYTES_PER_CALL = 5 * 1024 * 1024

_MAX_CACHE_BYTES = 24 * 1024 * 1024
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 64


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``.

    The definition itself is sent to tasks, so executors do not need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Batch version of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    In a plain byte-level BPE, no token spans the end of a word and the whitespace after it. For
    such tokenizers, texts are split at word ends and the token ids are cached per word.
    """

    def __init__(self, definition: str) -> None:
        # Spark gives a task one core, so the library's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's start offset."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, text_offsets = _strings_to_buffers(texts)
        boundaries = _word_end_mask(data)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries).astype(np.int32)
        words = _buffers_to_strings(data, boundaries).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        word_offsets = np.searchsorted(boundaries, text_offsets)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, caching new words until the cache is full."""
        is_cache_hit = pc.is_in(self._words, unique_words)
        cached_words = self._words.filter(is_cache_hit)
        cached_ids = self._ids.filter(is_cache_hit)
        new_words = unique_words.filter(pc.invert(pc.is_in(unique_words, cached_words)))
        new_ids = self._encode_words(new_words)
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        indices = pc.index_in(unique_words, pa.concat_arrays([cached_words, new_words]))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, concatenating words to amortize per-call overhead."""
        data, offsets = _strings_to_buffers(words)
        must_split = ~_word_end_mask(data)[offsets]
        must_split[::_WORDS_PER_STRING] = must_split[-1] = True
        ids, _ = self._encode_each(_buffers_to_strings(data, offsets[must_split]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.empty(0, "<u4")], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings.slice(start, _STRINGS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_arrays.append(np.fromiter(chain.from_iterable(ids), "<u4"))
            lengths.extend(map(len, ids))
        return np.concatenate(id_arrays), lengths_to_offsets(lengths)


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return the byte length per token id, or None if this is not a plain byte-level BPE."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    is_plain_bpe = (
        definition["normalizer"] is None
        and expected_pre_tokenizer.items()
        <= (definition["pre_tokenizer"] or {}).items()
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    # The vocabulary represents each byte as one character.
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    lengths = np.zeros(max(length_by_id) + 1, np.int32)
    lengths[list(length_by_id)] = list(length_by_id.values())
    return lengths


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a run of whitespace definitely starts."""
    # The preceding character must be visible ASCII or in the range U+00C0 to U+07FF.
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:] = (data > 0x20) & (data < 0x7F)
    is_word_end[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_end[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    return is_word_end


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    strings = strings.cast(pa.string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
