"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from assaymart.llm import arrays
from assaymart.llm.chunks import encode_in_chunks, find_safe_split_points

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Larger blocks have a lower proportion of distinct words, so they deduplicate better.
_BLOCK_BYTES = 24 << 20
_CHUNKS_PER_TEXT = 64
_CALL_BYTES = 1 << 14


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class TextEncoder:
    """Encodes batches of texts as token ids, appending ``end_id`` to each. Null or empty text yields only ``end_id``.

    Texts are never truncated. No special tokens are added, and any that appear in a text are encoded as plain text.
    The encoder is serialized with its vocabulary, so executors do not need the file. When the tokenizer allows it,
    words are deduplicated within each block of texts before being passed to the library.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Each Spark task gets one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    @classmethod
    def load(cls, path: str, end_id: int) -> TextEncoder:
        """Load an encoder from a tokenizer JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __reduce__(self) -> tuple:
        return type(self), (self._definition, self._end_id)

    def __call__(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in batches, preserving input order."""
        for encoded in self._encode_texts(texts):
            ids, offsets = arrays.flatten_lists(encoded)
            yield arrays.to_list_array(
                np.insert(ids.to_numpy(), offsets[1:], self._end_id),
                offsets + np.arange(len(offsets)),
            )

    def _encode_texts(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        if self._token_bytes is None:
            for row_slice in arrays.iter_text_slices(texts):
                yield pa.array(
                    self._encode(texts[row_slice].fill_null("")), pa.list_(pa.int32())
                )
        else:
            for row_slice in arrays.iter_text_slices(texts, _BLOCK_BYTES):
                yield from encode_in_chunks(texts[row_slice], self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks, concatenating them where the tokenizer is sure to split, since it is slow on tiny inputs."""
        data, offsets = arrays.flatten_bytes(chunks)
        is_text_start = ~find_safe_split_points(data, offsets)[offsets]
        is_text_start[::_CHUNKS_PER_TEXT] = True
        texts = arrays.to_string_array(data, offsets[is_text_start])
        ids = np.fromiter(chain.from_iterable(self._encode(texts)), np.int32)
        return arrays.to_list_array(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _encode(self, texts: pa.Array) -> Iterator[list[int]]:
        for row_slice in arrays.iter_text_slices(texts, _CALL_BYTES):
            batch = texts[row_slice].to_numpy(False).tolist()
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if not fixed. Byte-level tokens use a character per byte."""
    if not _is_plain_byte_level(config):
        return None
    vocabulary = config["model"]["vocab"]
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE: the standard regex split followed only by merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
