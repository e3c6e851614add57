"""Line-level text features that distinguish prose from navigation menus, all-caps text, symbols and repetition."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import flatten_bytes, splitmix64
from creditloom.llm.texts import tokenize_on_whitespace

# Characters are classified by the first byte of their UTF-8 encoding.
_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "separators": b"|/\\_=<>[]{}",
    "symbols": b"#$%&*+@^`~",
    "controls": bytes([*range(9), *range(10, 32), 127]),
}
_SENTENCE_TERMINATORS = (".", "?", "!", '"', "。", "？", "！", "…", "”")

LINE_FEATURE_NAMES = (
    "log_length",
    *_CHARACTER_CLASSES,
    "log_word_length",
    "short_words",
    "long_words",
    "words_without_letters",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "ends_a_sentence",
    "repeats_a_line",
)


@dataclass(frozen=True)
class LineFeatures:
    """Features of non-blank lines, in document order.

    ``owner`` is the index of each line's text, ``number`` its 1-based line number and ``figures`` its feature vector.
    """

    owner: np.ndarray
    number: np.ndarray
    length: np.ndarray
    figures: np.ndarray

    @property
    def follows(self) -> np.ndarray:
        """Whether each line has a preceding line in the same text."""
        return np.diff(self.owner, prepend=-1) == 0


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines, trim each line, and compute the ``LINE_FEATURE_NAMES`` features of non-blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.utf8_trim_whitespace(line_lists.flatten())
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_blank_indices)
    text_indices = text_indices[non_blank_indices]
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)

    ends_a_sentence = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(_SENTENCE_TERMINATORS)
    )
    features = [
        np.log(lengths),
        *np.sqrt(_count_character_classes(lines) / lengths),
        *_extract_word_features(lines),
        ends_a_sentence.to_numpy(zero_copy_only=False),
        _is_duplicate_in_group(
            text_indices, lines.dictionary_encode().indices.to_numpy()
        ),
    ]
    line_numbers = non_blank_indices - line_lists.offsets.to_numpy()[text_indices] + 1
    return LineFeatures(
        text_indices,
        line_numbers,
        lengths,
        np.stack(features, axis=1, dtype=np.float32, casting="unsafe"),
    )


def _count_character_classes(lines: pa.Array) -> np.ndarray:
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, byte_lengths = flatten_bytes(lines)
    bin_indices = np.repeat(np.arange(len(lines)) * num_classes, byte_lengths)
    bin_indices += byte_to_class[data]
    return (
        np.bincount(bin_indices, minlength=len(lines) * num_classes)
        .reshape(-1, num_classes)
        .T[:-1]
    )


def _extract_word_features(lines: pa.Array) -> list[np.ndarray]:
    words = tokenize_on_whitespace(lines)
    line_indices, word_ids = words.owner, words.code
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[word_ids]
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]

    def lag_word_ids(offset: int) -> np.ndarray:
        lagged = np.full(len(word_ids), -1, np.int64)
        lagged[offset:] = np.where(
            line_indices[offset:] == line_indices[:-offset], word_ids[:-offset], -1
        )
        return lagged

    previous_ids = lag_word_ids(1)
    trigram_hashes = splitmix64(
        (previous_ids << 32) + lag_word_ids(2)
    ) + word_ids.astype(np.uint64)
    word_features = (
        np.log(word_lengths),
        has_letter & (word_lengths <= 3),
        word_lengths >= 20,
        ~has_letter,
        word_ids == previous_ids,
        _is_duplicate_in_group(line_indices, word_ids),
        _is_duplicate_in_group(line_indices, trigram_hashes),
    )
    word_counts = np.maximum(np.bincount(line_indices, minlength=len(lines)), 1)
    return [
        np.bincount(line_indices, values, len(lines)) / word_counts
        for values in word_features
    ]


def _is_duplicate_in_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return pd.Index(
        splitmix64(splitmix64(group_ids) + values.astype(np.uint64))
    ).duplicated()
