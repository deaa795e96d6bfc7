"""Run a Hugging Face ``tokenizers`` tokenizer inside Spark tasks."""

import functools
import itertools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reeltone.llm.batches import as_binary, lengths_to_bounds, chunk_ranges, flatten
from reeltone.llm.slice_cache import SliceCache

ID_TYPE = np.dtype("<u4")

# The library uses on the order of 100 bytes per token while encoding, so limit the input size of each call.
_BYTES_PER_CALL = 2**15

# Tokenizer steps that are known never to cross the boundaries from ``_find_word_boundaries``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# A word that none of these steps changes or splits: lowercase Latin-1 letters with an optional leading space.
_PLAIN_WORD = r"\A ?[a-zß-öø-ÿ]+\z"
# Byte-level vocabularies map each byte that is not a visible Latin-1 character to a code point from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))

_ALPHANUMERIC, _SIGN, _BLANK, _CONTROL, _BEYOND_ASCII = range(5)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of the vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer whose definition is read once and broadcast, so executors need no local copy of the file.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """

    definition: Broadcast
    n_ids: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> "SharedTokenizer":
        definition = Path(path).read_text(encoding="utf-8")
        n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(definition), n_ids)

    def narrow_type(self, end_id: int) -> np.dtype:
        """Return the smallest dtype for all token ids and ``end_id``, to keep shuffles and scratch tables small."""
        return np.dtype("<u2") if max(self.n_ids - 1, end_id) < 2**16 else ID_TYPE

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text bounds, appending ``end_id`` to each text if given. Nulls count as empty."""
        ids, bounds = _get_encoder(self.definition.value).encode(texts)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer encodes words independently."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            SliceCache(self._encode_words)
            if _is_wordwise(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, bounds = flatten(texts)
        if self._cache is None:
            return flatten(self._encode_each(as_binary(content, bounds)), ID_TYPE)
        word_bounds = _find_word_boundaries(content, bounds)
        ids, token_bounds = flatten(
            self._cache.encode(as_binary(content, word_bounds)), ID_TYPE
        )
        return ids, token_bounds[np.searchsorted(word_bounds, bounds)]

    def _encode_each(self, slices: pa.Array) -> pa.Array:
        texts, id_lists = slices.view(pa.large_string()), []
        for chunk in chunk_ranges(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), ID_TYPE)
        return as_binary(ids, lengths_to_bounds([len(id_list) for id_list in id_lists]))

    def _encode_words(self, slices: pa.Array) -> pa.Array:
        """Encode words, passing plain ones directly to the model to skip the much slower preprocessing steps."""
        is_plain = np.asarray(
            pc.match_substring_regex(slices.view(pa.large_string()), _PLAIN_WORD)
        )
        content, bounds = flatten(slices.filter(is_plain))
        mapped_text = _BYTE_TO_UNICODE[content].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        strips_space = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0] == "a"
        starts = bounds[:-1] + strips_space * (content[bounds[:-1]] == ord(" "))
        ids = []
        ends = [0]
        for start, end in zip(starts.tolist(), bounds[1:].tolist()):
            ids += [token.id for token in tokenize(mapped_text[start:end])]
            ends.append(len(ids))
        encoded = pa.concat_arrays(
            [
                self._encode_each(slices.filter(~is_plain)),
                as_binary(np.array(ids, ID_TYPE), ends),
            ]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))


_get_encoder = functools.lru_cache(maxsize=1)(_Encoder)


def _is_wordwise(definition: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            definition[section].get(steps_key, [definition[section]])
            if definition.get(section)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    first_splitter, *later_splitters = get_steps("pre_tokenizer", "pretokenizers") or [
        {}
    ]
    return (
        all(
            matches_any(step, _WORDWISE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches_any(first_splitter, _WORDWISE_SPLITTERS)
        and all(
            matches_any(step, ({"type": "ByteLevel", "add_prefix_space": False},))
            for step in later_splitters
        )
        and len(later_splitters) == (first_splitter["type"] != "ByteLevel")
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )


def _classify_byte(byte: int) -> int:
    if byte > 0x7F:
        return _BEYOND_ASCII
    if byte in b" \n":
        return _BLANK
    return (
        _ALPHANUMERIC
        if chr(byte).isalnum()
        else _SIGN if chr(byte).isprintable() else _CONTROL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _find_word_boundaries(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets safe to split at: ``bounds``, whitespace after visible text, symbols after alphanumerics."""
    byte_classes = np.frombuffer(content.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ((before == _ALPHANUMERIC) & (after == _SIGN)) | (
        (before <= _SIGN) & (after == _BLANK)
    )
    after_multibyte = np.flatnonzero((before == _BEYOND_ASCII) & (after == _BLANK)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        content[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
