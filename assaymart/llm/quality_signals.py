"""Count-based signals for text quality filtering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from assaymart.llm import arrays
from assaymart.llm.words import RollingHashes, Words, is_uppercase

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_lines",
)
# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def compute_text_signals(text: Column) -> Column:
    """Return a struct of quality signals computed over the full text. All counts are 0 for null or blank text.

    * ``n_words``: number of words.
    * ``word_chars``, ``n_symbols``, ``n_capitals``: characters, symbols and uppercase letters (A-Z) in those words.
    * ``n_lines``: non-blank lines.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated word 8-gram, including its first occurrence.
    """

    @arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def count_signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_count_signals, arrays.rebatch_texts(batches))

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on a signal.
    return count_signals.asNondeterministic()(text)


def _count_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    text_offsets = words.starts[words.offsets]
    is_continuation_byte = (words.data & 0xC0) == 0x80
    is_symbol = np.any([words.data == symbol for symbol in SYMBOLS], axis=0)
    lines_per_text = [
        _non_blank_lines(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": np.diff(text_offsets)
        - words.counts
        - arrays.count_per_item(is_continuation_byte, text_offsets),
        "n_symbols": arrays.count_per_item(is_symbol, text_offsets),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeat_words(words),
        "n_capitals": arrays.count_per_item(is_uppercase(words.data), text_offsets),
        "n_lines": [len(lines) for lines in lines_per_text],
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in SIGNALS], SIGNALS
    )


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _count_repeat_words(words: Words) -> np.ndarray:
    window_starts, text_idx = words.windows(REPEAT_WINDOW)
    # Add the text index to the hash so identical windows in different texts get different keys.
    keys = RollingHashes(words).of(window_starts, REPEAT_WINDOW) + text_idx
    order = np.argsort(keys)
    key_counts = np.diff(arrays.find_run_offsets(keys[order]))
    repeat_starts = window_starts[order[np.repeat(key_counts > 1, key_counts)]]
    return arrays.count_per_item(
        arrays.spans_to_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, words.offsets[-1]
        ),
        words.offsets,
    )
