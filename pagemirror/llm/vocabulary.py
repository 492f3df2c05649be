"""Byte-level BPE vocabularies, read from the JSON files of the `tokenizers` library."""

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace

from pagemirror.llm.text import flatten_to_bytes

# Supported pre-tokenizer split patterns: the built-in byte-level pattern, which keeps whitespace,
# and the word-level pattern, which drops it.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer files map printable bytes to themselves and the rest to code points from U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_BYTE_TO_CHAR = [
    chr(b if b in _PRINTABLE else 256 + _UNPRINTABLE.index(b)) for b in range(256)
]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}


def load_vocabulary(filename: str, directory: str | None = None) -> "Vocabulary":
    """Load a tokenizer file from `directory`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary(
        (Path(directory or os.environ["TOKENIZER_DIR"]) / filename).read_text("utf-8")
    )


class Vocabulary:
    """A tokenizer's pre-tokenization rules, ranked `merges` and token bytes (`spellings`).

    It is serialized with each task, so executors don't need the file. Raises ValueError if the
    tokenizer uses features that would tokenize differently here than in the `tokenizers` library.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        vocab = config["model"]["vocab"]
        _require_plain_bpe(model, config["added_tokens"], config["decoder"])
        self._normaliser = tokenizer.normalizer
        self._words = re.compile(
            _expand_character_classes(_get_split_pattern(config["pre_tokenizer"]))
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        word_suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([vocab[char] for char in _BYTE_TO_CHAR])
        self._final_ids = np.array(
            [vocab[char + word_suffix] for char in _BYTE_TO_CHAR]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        _validate_merge_order(merges)
        self.merges = np.array(merges, np.int64).reshape(-1, 3)

        vocab_size = max(tokenizer.get_vocab().values()) + 1
        tokens = [
            tokenizer.id_to_token(token_id) or "" for token_id in range(vocab_size)
        ]
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        self.spellings = pa.array(map(to_bytes, tokens), pa.binary())
        self.separator = b"" if config["decoder"] else b" "

    def symbols(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize `texts` and return the unmerged symbol ids, word offsets and text offsets."""
        words = []
        cumulative_word_counts = [0]
        special_tokens = {}
        normalise = self._normaliser.normalize_str if self._normaliser else str
        for text in texts:
            for i, part in enumerate(self._specials.split(text)):
                if i % 2:
                    special_tokens[len(words)] = self._special_ids[part]
                    words.append("?")
                else:
                    words += self._words.findall(normalise(part))
            cumulative_word_counts.append(len(words))
        data, offsets = flatten_to_bytes(pa.array(words, pa.large_string()))
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(special_tokens)]] = list(special_tokens.values())
        return symbols, offsets, offsets[cumulative_word_counts]


def _token_to_bytes(token: str) -> bytes:
    """Decode a byte-level token to raw bytes. Special tokens may be stored as plain text."""
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return token.encode()


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_SPLIT
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            pattern == _WORD_SPLIT
        ):
            return _WORD_SPLIT
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


def _expand_character_classes(pattern: str) -> str:
    """Expand character classes to explicit ranges that match the `tokenizers` Unicode version."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        matching_chars = Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            all_chars
        )
        code_points = np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        pattern = pattern.replace(
            char_class, "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        )
    return pattern


def _require_plain_bpe(
    model: dict, added_tokens: list[dict], decoder: dict | None
) -> None:
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or any(model[option] for option in options):
        raise ValueError(f"only BPE without {', '.join(options)} is supported")
    if any(token[flag] for token in added_tokens for flag in flags):
        raise ValueError(f"added tokens can't be {', '.join(flags)}")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder['type']}")


def _validate_merge_order(merges: list[tuple[int, int, int]]) -> None:
    """Check that no merge produces an earlier merge's input, so ranks can be applied in order."""
    seen_inputs = set()
    for left, right, merged in merges:
        seen_inputs.update((left, right))
        if merged in seen_inputs:
            raise ValueError(f"token {merged} is merged before it is made")
