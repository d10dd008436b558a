"""Batch tokenization that produces exactly the same token IDs as the underlying library.

A few common words make up most of a corpus. If the tokenizer's configuration guarantees that no token
spans a word boundary, texts are split at those boundaries and each distinct fragment is encoded once
per task. All other tokenizers receive whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from toolcast.llm.batches import to_binary_array, flatten_bytes

MEMO_BYTES = 96 << 20

_CACHE_ENTRY_BYTES = 128
_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])

# Tokenizer pipeline steps that give the same result on fragments as on the whole text.
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOCAL_NORMALISERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITE_SPACE]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Matches a word of Latin-1 letters, which a plain byte-level tokenizer passes to its model unsplit. The model
# represents printable bytes as themselves and all other bytes as code points starting at 256.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]+|\xC3[^\x97\xB7])++")
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Text encoder backed by a `tokenizers` (.json) or SentencePiece (.model) file.

    The file is read on construction and serialised with the tasks. The encoder does not add special
    tokens, truncate or pad. Special tokens within a text get the library's default handling.
    """

    def __init__(self, path: str) -> None:
        suffix = Path(path).suffix
        if suffix not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model tokenizer: {path}")
        self._library = "tokenizers" if suffix == ".json" else "sentencepiece"
        self._content = Path(path).read_bytes()
        config = json.loads(self._content) if suffix == ".json" else None
        self._by_fragment = config is not None and _supports_fragment_encoding(config)
        self.folds_white_space = (
            self._by_fragment
            and _COLLAPSE_WHITE_SPACE
            in _get_stage_steps(config["normalizer"], "normalizers")
        )
        self._is_plain = (
            self._by_fragment
            and not config["normalizer"]
            and "use_regex" in config["pre_tokenizer"]
        )
        self._encode_bytes: Callable[[bytes], list[int]] | None = None
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def digest(self) -> str:
        """Return a hash that identifies the tokenizer by its file content and library version."""
        return hashlib.sha256(
            f"{self._library} {version(self._library)}\n".encode() + self._content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token IDs of `texts` and the offsets that delimit each text."""
        if not self._by_fragment:
            return self._encode_each(texts.cast(pa.binary()).to_pylist())
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(_find_fragment_boundaries(data), True)
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._recall(fragments.dictionary).take(fragments.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(fragment_offsets, text_offsets)] // 4,
        )

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Return each distinct fragment's token IDs as binary, encoding those not in the size-limited cache."""
        if self._memo_bytes > MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        keys = fragments.to_numpy(zero_copy_only=False).tolist()
        misses = [fragment for fragment in keys if fragment not in self._memo]
        ids, offsets = self._encode_each(misses)
        self._memo.update(
            zip(
                misses,
                to_binary_array(ids, offsets).to_numpy(zero_copy_only=False),
                strict=True,
            )
        )
        self._memo_bytes += (
            ids.nbytes + sum(map(len, misses)) + _CACHE_ENTRY_BYTES * len(misses)
        )
        return pa.array(list(map(self._memo.__getitem__, keys)), pa.binary())

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._encode_bytes is None:
            self._encode_bytes = self._load()
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.fromlist(self._encode_bytes(text))
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)

    def _load(self) -> Callable[[bytes], list[int]]:
        """Load the library's encoder, single-threaded because Spark already runs a task on every core."""
        if self._library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda text: processor.encode(text.decode())
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        is_plain = self._is_plain
        tokenize_word = tokenizer.model.tokenize

        def encode(text: bytes) -> list[int]:
            if is_plain and _PLAIN_WORD.fullmatch(text):
                return [
                    token.id
                    for token in tokenize_word(
                        charmap_decode(text, "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
            return tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids

        return encode


def _find_fragment_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a fragment.

    A fragment starts at whitespace after a known non-whitespace character, at punctuation after an ASCII
    letter, and at an ASCII letter after a single line feed.
    """
    is_boundary = np.zeros(len(data), bool)
    candidates = np.flatnonzero(data[2:-1] < ord("A")) + 2
    lead = data[candidates - 2]
    previous = data[candidates - 1]
    current = data[candidates]
    # Two-byte characters above the Latin-1 symbols are never whitespace.
    after_word = _VISIBLE[previous] | ((lead >= 0xC3) & (lead <= 0xDF))
    is_boundary[candidates] = (_WHITE_SPACE[current] & after_word) | (
        _PUNCTUATION[current] & _LETTER[previous]
    )
    line_starts = candidates[after_word & (current == ord("\n"))] + 1
    is_boundary[line_starts] |= _LETTER[data[line_starts]]
    return is_boundary


def _supports_fragment_encoding(config: dict[str, Any]) -> bool:
    """Return whether encoding fragments separately is known to give the same IDs as encoding the whole text."""
    normalisers = _get_stage_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    if pre_tokenizers[-1].get("use_regex", True):
        is_supported = not normalisers and len(pre_tokenizers) == 1
    else:
        is_supported = pre_tokenizers[:-1] == [_WORD_SPLIT] and all(
            step in _LOCAL_NORMALISERS for step in normalisers
        )
    return (
        is_supported
        and not config["model"].get("dropout")
        and all(map(_is_single_fragment_token, config["added_tokens"]))
    )


def _is_single_fragment_token(added_token: dict[str, Any]) -> bool:
    content = np.frombuffer(added_token["content"].encode(), np.uint8)
    is_context_dependent = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    has_non_alpha = not added_token["content"].isalpha()
    return (
        has_non_alpha
        and not is_context_dependent
        and not (_WHITE_SPACE | _PUNCTUATION)[content].any()
    )


def _get_stage_steps(
    stage: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return [] if stage is None else stage.get(steps_key, [stage])
