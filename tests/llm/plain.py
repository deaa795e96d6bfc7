"""Naive reference implementations that compute the expected output of the corpus operators."""

import base64
import functools
import hashlib
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from reeltone.llm.tokens import tokenizer_file

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def bytes_to_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(ids_to_bytes(ids))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@functools.cache
def library_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_library(name: str, texts: Iterable[str | None]) -> list[list[int]]:
    encodings = library_tokenizer(name).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@functools.cache
def rank_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def split_words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def find_repeated_positions(words: list[str], n: int) -> set[int]:
    """Return the indices of words covered by an n-gram that occurs more than once."""
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def find_base_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_shingles(text: str | None, n: int) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER_ASCII))
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, len(words) > 0))
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    adjacency, component_ids = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def near_duplicate_rows(
    texts: dict[int, str | None], n: int, percent: int = 80
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows using all-pairs Jaccard similarity."""
    shingles = {doc_id: build_shingles(text, n) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for left_id, a in shingles.items()
        for right_id, b in shingles.items()
        if 0 < percent * len(b) <= 100 * len(a) <= 100 * len(b)
        and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    component = components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in shingles
    ]
