"""Byte-level BPE vocabulary: pre-tokenization, merge application and decoding."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, normalizers

from panelrisk.llm.batches import RaggedArray, group_by_row, unpack_ragged

# Standard byte-level pre-tokenization pattern. Merges never cross word boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Longer words are merged individually with a heap, since the vectorised path needs one pass per merge.
SHORT_WORD_BYTES = 64


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table: printable Latin-1 maps to itself, other bytes to U+0100 onwards."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


@cache
def _unicode_substitutions() -> dict[str, str]:
    """Map characters that ``regex`` and ``tokenizers`` classify differently to a substitute in the latter's class.

    The libraries may use different Unicode versions, so only one of them may recognise a new letter or digit.
    """
    # All letters and digits are in the first four Unicode planes.
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    regex_classes, tokenizer_classes = {}, {}
    for substitute, pattern in {"x": r"\P{L}+", "0": r"\P{N}+"}.items():
        regex_classes |= dict.fromkeys(regex.sub(pattern, "", characters), substitute)
        tokenizer_classes |= dict.fromkeys(
            normalizers.Replace(Regex(pattern), "").normalize_str(characters),
            substitute,
        )
    return {
        char: tokenizer_classes.get(char, "!")
        for char, _ in regex_classes.items() ^ tokenizer_classes.items()
    }


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark allows in strings, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.string(),
        )
    return texts


def _word_start_mask(texts: RaggedArray) -> np.ndarray:
    """Flag spaces followed by a visible character in the same text. The mask covers each byte and the end offset."""
    is_visible = np.arange(256) > 0x20
    is_visible[list(_WHITESPACE_LEAD_BYTES)] = False
    is_start = np.zeros(len(texts.values) + 1, bool)
    is_start[:-2] = (texts.values[:-1] == 0x20) & is_visible[texts.values[1:]]
    is_start[texts.offsets - 1] = False
    return is_start


def _check_supported(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model["type"] != "BPE",
        config["normalizer"],
        pretokenizer.get("type") != "ByteLevel"
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    if any(unsupported_options):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout."
        )


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables. ``pairs`` holds the sorted merge pairs packed as integers; ``ranks`` holds their priority."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_by_rank: np.ndarray
    special: dict[str, int]
    stand_ins: dict[str, str]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a local JSON file in the ``tokenizers`` format."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        # Reserve an extra empty entry at the end for all out-of-vocabulary ids.
        token_bytes = [b""] * (max((vocab | special_tokens).values()) + 2)
        for token, token_id in (vocab | special_tokens).items():
            token_bytes[token_id] = (
                token.encode()
                if token in special_tokens
                else bytes(map(char_to_byte.get, token))
            )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            pa.array(token_bytes, pa.binary()),
            np.array([vocab[char] for char in alphabet]),
            np.sort(pairs),
            np.argsort(pairs),
            np.array([vocab[left + right] for left, right in merges]),
            special_tokens,
            _unicode_substitutions(),
        )

    def split(self, texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
        """Pre-tokenize texts, returning per-text indices and the dictionary of distinct words and special tokens.

        A space before a visible character starts a word, unless a special token follows. Texts are first split into
        segments at these boundaries, so the regex only processes each distinct segment once.
        """
        data, text_offsets = unpack_ragged(_replace_invalid_utf8(texts))
        is_boundary = self._safe_cuts(RaggedArray(data, text_offsets))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = RaggedArray(data, boundaries).packed().dictionary_encode()

        # The same boundaries let distinct segments be concatenated for matching, except where one began a text.
        distinct = unpack_ragged(segments.dictionary)
        chunk_offsets = np.union1d(
            distinct.offsets[~self._safe_cuts(distinct)[distinct.offsets]], [0]
        )
        chunks = (
            RaggedArray(distinct.values, chunk_offsets)
            .packed()
            .cast(pa.string())
            .to_pylist()
        )
        matches = pa.array(
            list(chain.from_iterable(map(self._cut, chunks))), pa.string()
        )
        words = matches.dictionary_encode()
        segment_words = RaggedArray(
            words.indices.to_numpy(),
            np.searchsorted(unpack_ragged(matches).offsets, distinct.offsets),
        )
        indices, offsets = unpack_ragged(
            segment_words.packed().take(segments.indices), np.int32
        )
        return (
            RaggedArray(indices, offsets[np.searchsorted(boundaries, text_offsets)]),
            words.dictionary,
        )

    def _safe_cuts(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of word boundaries that are safe to split at.

        A space before a special token belongs to the preceding whitespace, so any that may precede one is excluded.
        """
        is_boundary = _word_start_mask(texts)
        next_bytes = texts.values[1:]
        for first_byte in {token.encode()[0] for token in self.special}:
            is_boundary[: len(next_bytes)] &= next_bytes != first_byte
        return is_boundary

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        return regex.compile(
            f"({'|'.join(map(regex.escape, sorted(self.special, key=len, reverse=True)))})"
        )

    def _cut(self, text: str) -> Iterator[str]:
        parts = self._special_pattern.split(text) if self.special else [text]
        return chain.from_iterable(
            [part] if part in self.special else self._words(part) for part in parts
        )

    def _words(self, text: str) -> list[str]:
        if text.isascii() or self.stand_ins.keys().isdisjoint(text):
            return _PRETOKENIZE_PATTERN.findall(text)
        substituted = "".join(map(self.stand_ins.get, text, text))
        return [
            text[match.start() : match.end()]
            for match in _PRETOKENIZE_PATTERN.finditer(substituted)
        ]

    def merge(self, words: pa.Array) -> RaggedArray:
        """Encode each word's bytes as token ids by merging the leftmost lowest-rank pair until none remains."""
        data = unpack_ragged(words)
        symbols = self.byte_ids[data.values]
        word_indices = np.repeat(np.arange(len(words)), data.lengths)
        ids_by_word = {
            index: self._merge_long(
                symbols[data.offsets[index] : data.offsets[index + 1]].tolist()
            )
            for index in np.flatnonzero(data.lengths > SHORT_WORD_BYTES).tolist()
        }
        ids_by_word |= {
            index: [token_id]
            for token, token_id in self.special.items()
            if (index := words.index(token).as_py()) >= 0
        }
        is_pending = ~np.isin(word_indices, list(ids_by_word))
        parts = self._merge_in_step(symbols[is_pending], word_indices[is_pending])
        parts += [
            (np.array(ids), np.full(len(ids), index))
            for index, ids in ids_by_word.items()
        ]
        return group_by_row(*map(np.concatenate, zip(*parts)), len(words))

    def _merge_in_step(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per word in each vectorised pass. Return the symbols and word indices finished per pass."""
        sentinel_rank = len(self.ranks)
        finished = [(symbols[:0], word_indices[:0])]
        ranks = np.full(len(symbols), sentinel_rank)
        stale = np.arange(len(symbols))
        while length := len(symbols):
            ranks[stale] = sentinel_rank
            stale = stale[(stale >= 0) & (stale < length - 1)]
            pairs = symbols[stale] << 32 | symbols[stale + 1]
            pair_indices = np.minimum(
                np.searchsorted(self.pairs, pairs), sentinel_rank - 1
            )
            is_mergeable = (self.pairs[pair_indices] == pairs) & (
                word_indices[stale] == word_indices[stale + 1]
            )
            ranks[stale[is_mergeable]] = self.ranks[pair_indices[is_mergeable]]

            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            min_rank, pos = np.divmod(
                np.minimum.reduceat(ranks * length + np.arange(length), starts), length
            )
            keep = np.repeat(min_rank < sentinel_rank, np.diff(starts, append=length))
            finished.append((symbols[~keep], word_indices[~keep]))
            pos = pos[min_rank < sentinel_rank]
            symbols[pos], keep[pos + 1] = self.merged_by_rank[ranks[pos]], False
            pos = np.cumsum(keep)[pos] - 1
            symbols = symbols[keep]
            word_indices = word_indices[keep]
            ranks = ranks[keep]
            stale = np.append(pos - 1, pos)
        return finished

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        # The sentinel -1 marks the end of the word and symbols removed by a merge. It never matches a pair.
        symbols = [*symbols, -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))

        def get_rank(pos: int) -> int | None:
            return (
                None
                if pos < 0
                else self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(symbols) - 1)
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = int(self.merged_by_rank[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol >= 0]

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, offsets = unpack_ragged(
            self.spellings.take(np.minimum(ids.values, len(self.spellings) - 1))
        )
        return _replace_invalid_utf8(
            RaggedArray(data, offsets[ids.offsets]).packed().view(pa.string())
        )
