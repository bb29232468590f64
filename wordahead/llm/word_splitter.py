"""The ``tokenizer.json`` steps before BPE merging: added tokens, normalization, pre-tokenization.

Characters are classified using the Unicode tables of Python and ``regex``. If their Unicode version
differs from the original tokenizer's, recently added letters and combining marks may be split
differently.
"""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import regex

# Split pattern of the ByteLevel pre-tokenizer when ``use_regex`` is enabled.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class WordSplitter:
    added_ids: dict[str, int]
    added_pattern: re.Pattern
    normalisers: tuple[Callable[[str], str], ...]
    word_pattern: regex.Pattern

    @classmethod
    def of(cls, spec: dict) -> "WordSplitter":
        """Build a splitter from a parsed tokenizer file. Unsupported options raise an error."""
        added_ids = {}
        for token in spec["added_tokens"]:
            options = (token[name] for name in ("single_word", "lstrip", "rstrip"))
            is_normalized = token["normalized"] and spec["normalizer"]
            if any(options) or is_normalized or " " in token["content"]:
                raise ValueError(f"unsupported added token: {token}")
            added_ids[token["content"]] = token["id"]
        longest_first = "|".join(
            map(re.escape, sorted(added_ids, key=len, reverse=True))
        )
        return cls(
            added_ids,
            re.compile(f"({longest_first or '(?!)'})"),
            tuple(map(_normaliser, _steps(spec["normalizer"], "normalizers"))),
            regex.compile(
                _get_pre_tokenizer_pattern(
                    _steps(spec["pre_tokenizer"], "pretokenizers")
                )
            ),
        )

    def split(self, texts: list[str]) -> list[list[str | int]]:
        """Split each text into words, replacing added tokens with their ids."""
        words = self._words(texts)
        for i, added_match in enumerate(map(self.added_pattern.search, texts)):
            if added_match:
                parts = self.added_pattern.split(texts[i])
                parts[::2] = self._words(parts[::2])
                parts[1::2] = ([self.added_ids[token]] for token in parts[1::2])
                words[i] = [word for part in parts for word in part]
        return words

    def _words(self, texts: list[str]) -> list[list[str]]:
        for normalize in self.normalisers:
            texts = map(normalize, texts)
        return list(map(self.word_pattern.findall, texts))


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, bypassing Python's final-sigma rule."""
    return text.replace("Σ", "σ").lower()


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
