"""Language-agnostic document-level features for text quality scoring."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordahead.llm.ragged import (
    flatten_bytes,
    segment_ids,
    slice_by_weight,
    run_offsets,
    mix64,
)

_BYTES_PER_BATCH = 1 << 19
_PROSE_PUNCTUATION = ".,;:?'\"-()"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": bytes(
        sorted(map(ord, set(string.punctuation) - set(_PROSE_PUNCTUATION)))
    ),
    "white_space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
_UNIT_METRICS = (
    "mean_length",
    "max_length",
    "distinct_share",
    "top_share",
    "echo_share",
    "full_stop_share",
)
FEATURE_NAMES = (
    "bytes",
    "byte_entropy",
    *_BYTE_CLASSES,
    *(f"{unit}_{metric}" for unit in ("word", "line") for metric in _UNIT_METRICS),
    "trigram_distinct_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per UTF-8 text; empty texts yield all zeros."""
    weights = pc.binary_length(texts).to_numpy() + 256
    features = [
        _measure(texts[batch]) for batch in slice_by_weight(weights, _BYTES_PER_BATCH)
    ]
    return np.vstack([np.empty((0, len(FEATURE_NAMES))), *features])


def _measure(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.bincount(
        segment_ids(sizes) * 256 + data, minlength=len(texts) * 256
    ).reshape(-1, 256)
    total = np.maximum(sizes, 1)
    entropy = (counts * np.log2(total[:, None] / np.maximum(counts, 1))).sum(
        axis=1
    ) / total
    class_shares = (
        counts[:, list(members)].sum(axis=1) / total
        for members in _BYTE_CLASSES.values()
    )

    strings = texts.cast(pa.string(), safe=False)
    words = _TextUnits(pc.ascii_split_whitespace(strings))
    lines = _TextUnits(pc.split_pattern(strings, "\n"))
    return np.column_stack(
        [
            sizes,
            entropy,
            *class_shares,
            *words.measures(),
            *lines.measures(),
            words.distinct_trigrams(),
        ]
    )


class _TextUnits:
    """The non-empty words or lines of a batch of texts, dictionary-encoded as integer ids."""

    def __init__(self, unit_lists: pa.ListArray):
        non_empty = pc.binary_length(unit_lists.flatten()).to_numpy() > 0
        self._units = unit_lists.flatten().filter(non_empty)
        self._owners = (
            unit_lists.value_parent_indices().to_numpy()[non_empty].astype(np.int64)
        )
        self._kinds = (
            self._units.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        self._counts = np.bincount(self._owners, minlength=len(unit_lists))

    def measures(self) -> list[np.ndarray]:
        data, offsets = flatten_bytes(self._units)
        keys = self._owners << 32 | self._kinds
        distinct_keys, frequencies = np.unique(keys, return_counts=True)
        totals = [
            self._sum(distinct_keys >> 32),
            self._max(distinct_keys >> 32, frequencies),
            self._sum(self._owners[1:], keys[1:] == keys[:-1]),
            self._sum(self._owners, data[offsets[1:] - 1] == ord(".")),
        ]
        counts = np.maximum(self._counts, 1)
        lengths = np.diff(offsets)
        mean_length = self._sum(self._owners, lengths) / counts
        return [
            mean_length,
            self._max(self._owners, lengths),
            *(t / counts for t in totals),
        ]

    def distinct_trigrams(self) -> np.ndarray:
        trigram_starts = np.flatnonzero(self._owners[2:] == self._owners[:-2])
        keys = np.zeros(len(trigram_starts), np.uint64)
        for offset in range(3):
            keys = mix64(
                keys + self._kinds[trigram_starts + offset].view(np.uint64) + 1
            )
        keys = np.sort(self._owners[trigram_starts] << 48 | (keys >> 16).view(np.int64))
        distinct_keys = keys[run_offsets(keys)[:-1]]
        return self._sum(distinct_keys >> 48) / np.maximum(self._counts - 2, 1)

    def _sum(
        self, text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(self._counts))

    def _max(self, text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self._counts), np.int64)
        np.maximum.at(max_values, text_indices, values)
        return max_values
