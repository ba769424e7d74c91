"""Brute-force reference implementations that compute the expected operator output."""

import base64
import re
import string
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from assaymart.llm.chunks import SPLIT_PATTERN

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def line_dedup(
    rows: list[tuple], min_length=20, min_documents=3, keeper=max
) -> Counter:
    """Deduplicate lines across documents and return a multiset of (doc_id, text, n_lines, n_dropped)."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: keeper(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id is None or canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id, text and "\n".join(retained), len(lines), len(lines) - len(retained)
        ] += 1
    return result


def substring_dedup(rows: list[tuple], window: int) -> Counter:
    """Deduplicate n-grams across documents and return a multiset of (doc_id, retained words, n_words, n_removed)."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(words(text), window):
            min_doc_ids.setdefault(ngram, doc_id)
    result = Counter()
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(windows(tokens, window))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + i for start in starts for i in range(window)}
        result[
            doc_id,
            tuple(word for i, word in enumerate(tokens) if i not in removed),
            len(tokens),
            len(removed),
        ] += 1
    return result


def signals(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_lines)."""
    tokens = words(text)
    chars = "".join(tokens)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    repeated = {
        start + i
        for start, ngram in enumerate(windows(tokens, 8))
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols, n_capitals = (
        len(re.findall(pattern, chars)) for pattern in (r"[#*$%&|<>]", "[A-Z]")
    )
    return (
        len(tokens),
        len(chars),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        n_capitals,
        len(lines),
    )


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_groups(fingerprints: list[int], max_distance: int) -> set[frozenset[int]]:
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        components.add(frozenset(component))
    return components


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_ids: list[int], k: int
) -> dict[int, list[tuple[int, float]]]:
    vectors = vectors.astype(np.float64)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    result = {}
    for query_id in query_ids:
        (query_row,) = np.flatnonzero(ids == query_id)
        scores = (vectors * vectors[query_row]).sum(axis=1) / (norms * norms[query_row])
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if row != query_row
        ][:k]
        result[query_id] = [(ids[row], scores[row]) for row in top_k]
    return result


def read_ranks(path: str) -> dict[bytes, int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
