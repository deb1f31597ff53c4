"""Adapters for three tokenizer types, each with split rules that preserve token counts."""

import os
import re
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from lotwatch.llm.batches import to_utf8_buffer

# ASCII character classes of the byte-level split pattern. Other bytes never determine a boundary.
_ASCII_CLASSES = {1: rb"[A-Za-z]", 2: rb"[0-9]", 3: rb"[!-/:-@\[-`{-~]", 4: rb"\s"}
_WHITE_SPACE = 4
# Covers the leading UTF-8 byte of every Unicode whitespace character.
_WHITE_SPACE_LEAD_BYTES = rb"[\x00-\x20\xC2\xE1\xE2\xE3]"

_SPACE_BYTE = ord(" ")
# SentencePiece replaces spaces with this marker, and also treats it as a space in its input.
_WORD_START_MARKER = "\u2581"
# Every built-in SentencePiece normalisation rule except identity changes this text.
_NORMALISATION_PROBE = " \ufb01\xa0\t  A "


class Vocabulary(Protocol):
    """The tokenizer interface required for token counting."""

    def specials(self) -> list[str]:
        """Return the special tokens, which encode as one token anywhere in a text."""

    def entries(self) -> set[str]:
        """Return the vocabulary entries, decoded to the pre-tokens they could match."""

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return pre-tokens that preserve token counts, and each text's offsets into them."""

    def merged_length(self, pre_token: str) -> int:
        """Return the number of tokens the tokenizer produces for one pre-token."""


def load_vocabulary(path: str | os.PathLike) -> Vocabulary:
    """Load a ``tokenizers`` file or a SentencePiece ``.model``.

    Raises ``ValueError`` if the tokenizer has no known safe split rules, to avoid incorrect counts.
    """
    path = os.fspath(path)
    if path.endswith(".model"):
        candidates = [SentencePieceVocabulary(SentencePieceProcessor(model_file=path))]
    else:
        tokenizer = Tokenizer.from_file(path)
        candidates = [ByteLevelBpe(tokenizer), WordEndBpe(tokenizer)]
    for candidate in candidates:
        if candidate.applies():
            return candidate
    raise ValueError(
        f"{path} is not a plain byte-level BPE, word-end BPE or SentencePiece model"
    )


@dataclass(frozen=True)
class _Bpe:
    tokenizer: Tokenizer

    def applies(self) -> bool:
        model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        has_normalizer = self.tokenizer.normalizer is not None
        return (
            isinstance(model, models.BPE)
            and not model.dropout
            and not any(
                token.single_word or token.lstrip or token.rstrip for token in added
            )
            and not any(has_normalizer and token.normalized for token in added)
        )

    def specials(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def merged_length(self, pre_token: str) -> int:
        return sum(
            [
                len(self.tokenizer.model.tokenize(word))
                for word in self._split(pre_token)
            ]
        )

    def _split(self, text: str) -> list[str]:
        if (normalizer := self.tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class ByteLevelBpe(_Bpe):
    """Byte-level BPE, where a leading space belongs to the following word."""

    def applies(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            super().applies()
            and self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def entries(self) -> set[str]:
        decode = decoders.ByteLevel().decode
        return {
            decode([entry])
            for entry in self.tokenizer.get_vocab(with_added_tokens=False)
        }

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts wherever two adjacent bytes guarantee a pre-token boundary.

        Splits occur before a space followed by non-whitespace, and after a run of ASCII letters,
        digits or punctuation that does not end in an apostrophe. Some segments still hold several
        pre-tokens. The tokenizer splits those, so this logic is independent of the Unicode version.
        """
        data, offsets = to_utf8_buffer(texts)
        content = data.tobytes()
        classes = _classify_bytes(content, _ASCII_CLASSES)
        before, after = classes[:-1], classes[1:]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = (
            (before != after) & (before > 0) & (before < _WHITE_SPACE) & (after > 0)
        )
        is_start[1:-1] &= data[:-1] != ord("'")
        non_space = np.append(
            _classify_bytes(content, {1: _WHITE_SPACE_LEAD_BYTES}) == 0, False
        )
        non_space[offsets] = False
        is_start[:-1] |= (data == _SPACE_BYTE) & non_space[1:]
        is_start[offsets] = True
        split_offsets = np.flatnonzero(is_start)
        return _to_string_array(content, split_offsets), np.searchsorted(
            split_offsets, offsets
        )


class WordEndBpe(_Bpe):
    """BPE that drops whitespace and adds an end-of-word suffix to each word's last token."""

    def applies(self) -> bool:
        return (
            super().applies()
            and bool(self.tokenizer.model.end_of_word_suffix)
            and self.tokenizer.pre_tokenizer is not None
            and self._split("a b  1 2 . ! ") == list("ab12.!")
        )

    def entries(self) -> set[str]:
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        return {
            entry.removesuffix(suffix) for entry in vocabulary if entry.endswith(suffix)
        }

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_on_spaces(texts)


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """A SentencePiece model that adds a prefix space and has no pieces spanning word boundaries.

    A word therefore encodes the same in isolation as it does after a space within a text.
    """

    model: SentencePieceProcessor

    def applies(self) -> bool:
        expected = f" {_NORMALISATION_PROBE}".replace(" ", _WORD_START_MARKER)
        spans_words = any(
            _WORD_START_MARKER in entry.lstrip(_WORD_START_MARKER)
            for entry in self._pieces()
        )
        return (
            self.model.normalize(_NORMALISATION_PROBE) == expected and not spans_words
        )

    def specials(self) -> list[str]:
        return []

    def entries(self) -> set[str]:
        return {
            piece[1:]
            for piece in self._pieces()
            if piece.startswith(_WORD_START_MARKER)
        }

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_on_spaces(texts)

    def merged_length(self, pre_token: str) -> int:
        return len(self.model.encode(pre_token))

    def _pieces(self) -> list[str]:
        return self.model.id_to_piece(list(range(self.model.get_piece_size())))


def _split_on_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on and drop the first space of each run, unless it is a text's first or last byte."""
    data, offsets = to_utf8_buffer(texts)
    is_delimiter = np.zeros(len(data) + 1, bool)
    is_delimiter[1:-1] = (data[1:] == _SPACE_BYTE) & ~np.isin(
        data[:-1], (_SPACE_BYTE, _WORD_START_MARKER.encode()[-1])
    )
    is_delimiter[offsets] = is_delimiter[offsets - 1] = False
    delimiter_indices = np.flatnonzero(is_delimiter)
    offsets = offsets - np.searchsorted(delimiter_indices, offsets)
    split_offsets = np.union1d(
        offsets, delimiter_indices - np.arange(len(delimiter_indices))
    )
    return _to_string_array(
        data[~is_delimiter[:-1]].tobytes(), split_offsets
    ), np.searchsorted(split_offsets, offsets)


def _to_string_array(content: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, content))
    )


def _classify_bytes(content: bytes, patterns: dict[int, bytes]) -> np.ndarray:
    """Map each byte to the class ID of the pattern it matches, or 0 if none matches."""
    table = bytearray(256)
    for class_id, pattern in patterns.items():
        for match in re.finditer(pattern, bytes(range(256))):
            table[match.start()] = class_id
    return np.frombuffer(content.translate(table), np.uint8)
