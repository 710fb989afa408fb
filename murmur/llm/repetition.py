"""Quality rules on repetition within a document, from a suffix array.

The words of each text are sorted by suffix (prefix doubling over a block of
documents at a time). The longest common prefix of neighbours in that order
gives, for every position, the longest passage that starts there and occurs
again in the text: the maximal repeated passages. Their united spans and the
longest one are limited. They count from fewer words on than the windows of the
base rule, so phrases repeated with small changes between them are found too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.textcodes import Hasher, Words, blocks, covered, per_text

SYMBOLS = b"#*$%&|<>"


def longest_repeats(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeated passage of its text that starts there.

    ``levels[k]`` names the class of the 2**k words from a position on; only
    positions that still share a class are sorted again.
    """
    n = len(codes)
    best = np.zeros(n, np.int64)
    if not n:
        return best
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    order = np.lexsort((codes, text))
    new = np.ones(n, bool)
    new[1:] = (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank], 1
    while True:
        shared = ~(new & np.append(new[1:], True))
        slots = np.flatnonzero(shared)
        if not len(slots):
            break
        at = order[slots]
        ahead = at + step
        follow = np.where(ahead < end[at], rank[np.minimum(ahead, n - 1)] + 1, 0)
        # a suffix that ends here stands alone: no other of its text ends there too
        by = np.lexsort((follow, rank[at]))
        at, follow = at[by], follow[by]
        order = order.copy()
        order[slots] = at
        first = np.ones(len(at), bool)
        first[1:] = (rank[at][1:] != rank[at][:-1]) | (follow[1:] != follow[:-1])
        new = new.copy()
        new[slots] = first
        rank = rank.copy()
        rank[at] = slots[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
        levels.append(rank)
        step *= 2
    one, other = order[:-1], order[1:]
    pair = np.flatnonzero(levels[0][one] == levels[0][other])
    one, other = one[pair], other[pair]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = one + common, other + common
        inside = (a < end[one]) & (b < end[other])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common += same * (1 << k)
    np.maximum.at(best, one, common)
    np.maximum.at(best, other, common)
    return best


def repeated_lines(words: Words, hasher: Hasher) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    data, offsets = words.data, words.offsets
    feeds = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, side="right") - 1
    next_feed = np.append(feeds, len(data))[np.searchsorted(feeds, starts)]
    ends = np.minimum(next_feed, offsets[text + 1])
    told = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[told], ends[told], text[told]
    codes = hasher.ranges(hasher.prefix(hasher.letters[data]), starts, ends)
    order = np.lexsort((codes, text))
    again = np.zeros(len(order), bool)
    again[1:] = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][again], minlength=len(offsets) - 1)


def repetition_report(docs: DataFrame, *, window: int = 8, min_words: int = 20, repeat_percent: int = 30,
                      passage: int = 5, max_fraction: float = 0.3, max_repeat: int = 64) -> DataFrame:
    """Measure repetition in every text and judge it.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in windows of
    ``window`` words found twice or more), ``base_failed``, ``kept``,
    ``longest_repeat`` (words) and ``repeat_fraction``. A text fails the base
    rule with under ``min_words`` words or over ``repeat_percent`` percent of
    repeated words; one that passes is kept if its repeated passages of
    ``passage`` words or more cover at most ``max_fraction`` of it (their share
    is ``repeat_fraction``) and none is longer than ``max_repeat`` words, about
    a paragraph.

    Null and empty texts have no words and fail. Rows are judged one by one:
    repeated rows get equal results, null ids are kept, other columns are not
    read, and an empty table gives an empty result.
    """

    def measure(batches):
        hasher = Hasher()
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        for batch in blocks(batches, "text"):
            words = hasher.words(batch.column("text"))
            n = len(words.codes)
            counts = np.diff(words.bounds)
            longest = longest_repeats(words.codes, words.bounds)

            def in_repeats(least):
                at = np.flatnonzero(longest >= least)
                return per_text(covered(at, at + longest[at], n), words.bounds)

            repeated = in_repeats(window)
            letter = (words.data & 0xC0) != 0x80
            letters = np.concatenate([[0], np.cumsum(letter)])
            chars = per_text(letters[words.ends] - letters[words.starts], words.bounds)
            top = np.zeros(batch.num_rows, np.int64)
            np.maximum.at(top, np.repeat(np.arange(batch.num_rows), counts), longest)
            failed = (counts < min_words) | (100 * repeated > repeat_percent * counts)
            share = in_repeats(passage) / np.maximum(counts, 1)
            kept = ~failed & (share <= max_fraction) & (top <= max_repeat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (
                    counts, chars, per_text(symbol[words.data], words.offsets), repeated_lines(words, hasher),
                    repeated, failed, kept, top, share))],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "longest_repeat", "repeat_fraction"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, kept boolean, longest_repeat long, repeat_fraction double")
