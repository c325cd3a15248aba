"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer

NO_RANK = -1
# The byte-level pre-tokenizer's regex for splitting text into words. Tokenizer files that use it don't include it.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WORDWISE_NORMALIZERS = [{"type": name} for name in ("NFC", "NFD", "Lowercase")] + [
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
]
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into one 64-bit integer."""
    return left.astype(np.int64) << 32 | right


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if it is visible in Latin-1, otherwise the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _require(condition: bool, requirement: str) -> None:
    if not condition:
        raise ValueError(f"This vocabulary can't be used: it needs {requirement}")


def _get_word_pattern(pre_tokenizer: dict) -> str:
    *splits, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    _require(
        last.get("type") == "ByteLevel" and not last["add_prefix_space"],
        "byte-level words with no added space",
    )
    _require(len(splits) + last["use_regex"] == 1, "exactly one pattern for words")
    if not splits:
        return BYTE_LEVEL_PATTERN
    _require(
        splits[0].get("behavior") == "Removed" and splits[0].get("invert"),
        "a pattern that matches the words",
    )
    return splits[0]["pattern"]["Regex"]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup tables. They take a few megabytes and are serialized with the tasks."""

    # Decoded bytes, indexed by token id. Decoding inserts ``joiner`` between tokens.
    spellings: pa.Array
    joiner: bytes
    # Token ids indexed by byte value, for word-internal and word-final positions.
    inner_ids: np.ndarray
    final_ids: np.ndarray
    # Left, right and merged token ids, indexed by merge rank.
    merges: np.ndarray
    # Sorted codes of the mergeable pairs, and their merge ranks.
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    special_ids: dict[str, int]
    normalizer: Normalizer | None
    word_pattern: str

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a local file, ignoring truncation and padding and rejecting unsupported settings that change token ids.

        A match of its word pattern must not extend into whitespace that follows a non-whitespace character.
        """
        json_text = Path(path).read_text(encoding="utf-8")
        spec = json.loads(json_text)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        normalizer = spec["normalizer"]
        decoder = spec["decoder"]
        steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
        _require(
            model["type"] == "BPE"
            and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)),
            "a plain BPE model",
        )
        _require(
            all(step in _WORDWISE_NORMALIZERS for step in steps),
            "a normalizer that works word by word",
        )
        _require(
            not any(
                token[name]
                for token in added_tokens
                for name in _UNSUPPORTED_TOKEN_OPTIONS
            ),
            "literal added tokens",
        )
        _require(
            not decoder or decoder["type"] == "ByteLevel",
            "a byte-level decoder or none",
        )

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        alphabet = _bytes_to_unicode()
        token_ids = model["vocab"] | special_ids
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.fromiter(
            (
                (token_ids[left], token_ids[right], token_ids[left + right])
                for left, right in pairs
            ),
            (np.int32, 3),
        )
        last_merge_rank = np.full(max(token_ids.values()) + 1, NO_RANK)
        np.maximum.at(last_merge_rank, merges[:, 2], np.arange(len(merges)))
        _require(
            (last_merge_rank[merges[:, :2]].T < np.arange(len(merges))).all(),
            "merges in the order of their training",
        )

        token_bytes = [b""] * len(last_merge_rank)
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        for token, token_id in token_ids.items():
            is_byte_level = decoder and all(char in char_to_byte for char in token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        codes = np.append(
            encode_pairs(merges[:, 0], merges[:, 1]), np.iinfo(np.int64).max
        )
        return cls(
            spellings=pa.array(token_bytes, pa.binary()),
            joiner=b"" if decoder else b" ",
            inner_ids=np.array([token_ids[char] for char in alphabet], np.int32),
            final_ids=np.array(
                [
                    token_ids[char + (model["end_of_word_suffix"] or "")]
                    for char in alphabet
                ],
                np.int32,
            ),
            merges=merges,
            sorted_pairs=np.sort(codes),
            pair_ranks=np.argsort(codes).astype(np.int32),
            special_ids=special_ids,
            normalizer=Tokenizer.from_str(json_text).normalizer if normalizer else None,
            word_pattern=_get_word_pattern(spec["pre_tokenizer"] or {}),
        )

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Return the merge rank of each code from ``encode_pairs``, or ``NO_RANK`` if the pair can't be merged."""
        indices = np.searchsorted(self.sorted_pairs, codes)
        return np.where(
            self.sorted_pairs[indices] == codes, self.pair_ranks[indices], NO_RANK
        )
