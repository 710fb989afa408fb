"""Packing of tokenised documents into training sequences of a fixed length.

Documents of one length are interchangeable, so the packing is planned on the
number of pieces of each length: a table bounded by the sequence length, not
by the corpus. Bin completion branches over the undominated fillings around the
longest piece left, bounded by waste, and starts from the best-fit plan. Every
piece then finds its place from its length and its rank among the pieces of
that length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.textcodes import blocks
from murmur.runtime import cut_lineage

CACHED_WORDS = 500_000  # words in use; as many older ones are kept beside them
PUNCTUATION = b".,;:!?%&*$#|"
SHORTLIST = 500  # fillings looked at around one piece

Filling = tuple[tuple[int, int], ...]  # lengths, each with its number of pieces


def load_tokenizer(path: str):
    """The tokenizer of a file, once per process: a worker runs many tasks and would not get all its memory back.

    It is kept at the ``tokenizers`` module, as functions of this one reach
    executors by value and their globals last for one task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task's own core only
    import tokenizers

    loaded = tokenizers.__dict__.setdefault("loaded_by_path", {})
    if path not in loaded:
        loaded[path] = tokenizers.Tokenizer.from_file(path)
    return loaded[path]


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit numbers; texts are looked up word by word.

    Valid for tokenizers that drop white space, keep letters apart from
    punctuation, ignore case and mark the token that ends a run of letters by
    ``</w>``: many runs are then encoded as one text and told apart by it.

    Once there are too many words, they become the older ones and replace the
    older ones before them. A word that is met again comes back from there, so
    only rare words are ever encoded twice.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = load_tokenizer(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, lines: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]

    def unknown(self, words: set[bytes]) -> list[bytes]:
        """The words still to be learned; older ones are taken into use again."""
        words = words - self.keys()
        again = words & self.older.keys()
        self.update(zip(again, map(self.older.__getitem__, again)))
        return list(words - again)

    def learn_runs(self, runs: list[bytes]) -> None:
        """Learn runs of letters."""
        lines = [b" ".join(runs[i:i + 256]).decode() for i in range(0, len(runs), 256)]
        ids = np.concatenate([np.zeros(0, "<u4"), *self.encode(lines)]).astype("<u4")
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        if len(ends) == len(runs):
            data = ids.tobytes()
            self.update(zip(runs, map(data.__getitem__, map(slice, [0, *ends], ends))))
        else:  # the tokenizer cuts one of them
            self.learn_whole(runs)

    def learn_whole(self, words: list[bytes]) -> None:
        self.update(zip(words, (x.tobytes() for x in self.encode([w.decode() for w in words]))))

    def learn(self, words: list[bytes]) -> None:
        """Learn words; letters before punctuation are put together from both parts.

        Only letters are sure to end a token: in ``foo),`` the whole ``),`` is one.
        """
        runs = [word.rstrip(PUNCTUATION).lower() for word in words]
        letters = {run for run in set(runs) if run.isalpha() or normalize("NFC", run.decode()).lower().isalpha()}
        self.learn_runs(self.unknown(letters))
        whole = {word[len(run):] if run in letters else word for word, run in zip(words, runs)}
        self.learn_whole(self.unknown(whole))
        for word, run in zip(words, runs):
            if run in letters:
                self[word] = self[run] + self[word[len(run):]]

    def texts(self, texts: list[str | None]) -> list[bytes]:
        split = [(x or "").encode().split() for x in texts]
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self.learn(self.unknown(set().union(*split)))
        return [b"".join(map(self.__getitem__, words)) for words in split]


def load_words(path: str) -> WordTokens:
    """The words of a tokenizer, once per process like the tokenizer itself: later tasks go on with those learned before."""
    import tokenizers

    loaded = tokenizers.__dict__.setdefault("words_by_path", {})
    if path not in loaded:
        loaded[path] = WordTokens(path)
    return loaded[path]


def sequences_needed(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing of the pieces can beat.

    For every k up to half the capacity: pieces longer than capacity - k are
    alone, other long ones have a sequence each, and pieces from k on must fit
    beside those or open more.
    """
    number = np.zeros(capacity + 1, np.int64)
    number[list(counts)] = list(counts.values())
    upto, tokens = np.cumsum(number), np.cumsum(number * np.arange(capacity + 1))
    half = capacity // 2
    k = np.arange(half + 1)
    alone, long = upto[-1] - upto[capacity - k], upto[capacity - k] - upto[half]
    below = np.where(k > 0, tokens[k - 1], 0)
    spill = tokens[capacity - k] - below - long * capacity
    return int((alone + long + np.maximum(0, -(-spill // capacity))).max())


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing: every piece, longest first, goes where it leaves the least room.

    Sequences filled alike are one group, so all pieces of a length are placed in a few steps.
    """
    groups: dict[int, list[tuple[Filling, int]]] = {capacity: [((), sum(counts.values()))]}
    rooms = [capacity]

    def add(room: int, filling: Filling, times: int) -> None:
        if room not in groups:
            groups[room] = []
            insort(rooms, room)
        groups[room].append((filling, times))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = rooms[bisect_left(rooms, size)]
            filling, found = groups[room].pop()
            if not groups[room]:
                del groups[room]
                rooms.remove(room)
            copies = min(room // size, left)
            times = min(found, left // copies)
            add(room - copies * size, (*filling, (size, copies)), times)
            if found > times:
                add(room, filling, found - times)
            left -= copies * times
    return [(filling, times) for group in groups.values() for filling, times in group if filling]


def tightest_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Complete the longest piece left with the least waste found, as often as the pieces last, until none is left."""
    plan = []
    while counts:
        sizes, top = sorted(counts), max(counts)
        free = counts | {top: counts[top] - 1}
        waste, filling, tries = capacity - top + 1, (), 0

        def fill(room: int, below: int, chosen: Filling) -> None:
            nonlocal waste, filling, tries
            tries += 1
            if room < waste:
                waste, filling = room, chosen
            for at in range(bisect_right(sizes, room, 0, below) - 1, -1, -1):
                for copies in range(min(free[sizes[at]], room // sizes[at]), 0, -1):
                    if not waste or tries >= 4 * SHORTLIST:
                        return
                    fill(room - copies * sizes[at], at, (*chosen, (sizes[at], copies)))

        fill(capacity - top, len(sizes), ())
        need = Counter({top: 1})
        need.update(dict(filling))
        times = min(counts[size] // copies for size, copies in need.items())
        plan.append((tuple(need.items()), times))
        counts = {size: left for size, n in counts.items() if (left := n - need[size] * times)}
    return plan


def dominated(filling: Filling, room: int, others: int) -> bool:
    """Whether one piece left out could replace some pieces of the filling and use its room no worse.

    Whatever the replaced pieces are needed for, they fit where that piece would
    have gone. ``others`` and the sums below are sets of lengths, one bit each.
    """
    sums = several = 0
    for size, copies in filling:
        for _ in range(copies):
            several |= sums << size
            sums |= sums << size | 1 << size
    longer, width = (sums | 1) << 1, 1  # by 1 to ``room`` tokens
    while width < room:
        step = min(width, room - width)
        longer |= longer << step
        width += step
    return bool(others & (several | (longer if room else 0)))


def fillings(counts: dict[int, int], capacity: int, slack: int, effort: int) -> list[Filling]:
    """Undominated fillings around the longest piece that waste at most ``slack``, the least waste first."""
    sizes = sorted(counts)
    top = sizes[-1]
    free = counts | {top: counts[top] - 1}
    others = sum(1 << size for size in sizes if free[size])
    found, tries = [], 0

    def fill(room: int, below: int, chosen: Filling) -> None:
        nonlocal tries
        tries += 1
        used_up = sum(1 << size for size, copies in chosen if copies == free[size])
        if room <= slack and not dominated(chosen, room, others & ~used_up):
            found.append((room, chosen))
        for at in range(bisect_right(sizes, room, 0, below) - 1, -1, -1):
            for copies in range(min(free[sizes[at]], room // sizes[at]), 0, -1):
                if tries >= effort:
                    return
                fill(room - copies * sizes[at], at, (*chosen, (sizes[at], copies)))

    fill(capacity - top, len(sizes), ())
    return [tuple((Counter({top: 1}) + Counter(dict(chosen))).items()) for _, chosen in sorted(found, key=lambda x: x[0])]


def plan_sequences(counts: dict[int, int], capacity: int, effort: int = 100) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, for pieces given as {length: number}.

    Branch and bound: the first plan is best-fit decreasing or the tightest
    fillings one after another, whichever needs fewer sequences. Each branch
    then fixes a filling around the longest piece left, once or as often as its
    pieces last, and packs the rest by best fit. Branches whose waste rules out
    a shorter plan are cut. The search ends when the plan is proven shortest or
    after ``effort`` branches; it never returns more sequences than the first plan.
    """
    counts = {size: n for size, n in counts.items() if n}
    number = lambda plan: sum(times for _, times in plan)
    best, needed = best_fit(counts, capacity), sequences_needed(counts, capacity)
    if number(best) > needed:
        best = min(best, tightest_fit(counts, capacity), key=number)
    fewest = number(best)
    branches = [(counts, (), 0, (), 0)]
    while branches and fewest > needed and effort > 0:
        effort -= 1
        before, chosen, used, filling, times = branches.pop()
        taken = dict(filling)
        rest = {size: n - taken.get(size, 0) * times for size, n in before.items()}
        rest = {size: n for size, n in rest.items() if n}
        used += times
        if not rest or used + sequences_needed(rest, capacity) >= fewest:
            continue
        chosen = (*chosen, (filling, times)) if times else chosen
        tail = best_fit(rest, capacity)
        if used + number(tail) < fewest:
            best, fewest = [*chosen, *tail], used + number(tail)
        slack = (fewest - 1 - used) * capacity - sum(size * n for size, n in rest.items())
        for filling in reversed(fillings(rest, capacity, slack, SHORTLIST)):
            most = min(rest[size] // copies for size, copies in filling)
            branches += [(rest, chosen, used, filling, times) for times in sorted({1, most})]
    return best


def pack_documents(docs: DataFrame, *, tokenizer_file: str | None = None, length: int = 2048, end_token: int = 0,
                   effort: int = 100) -> DataFrame:
    """Tokenise every document, end it with ``end_token`` and place it in a sequence.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (token
    of its document it begins at), ``length``, ``ids_crc32`` (over its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``. Only
    documents over ``length`` tokens are cut. Pieces fill a sequence without
    gaps from offset 0. ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names; it has to drop white space.

    Null and empty texts are a single end token. Repeated rows are packed as
    often as they occur, null ids are kept, other columns are not read, and an
    empty table gives an empty result.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    last = np.array([end_token], "<u4").tobytes()

    def tokenise(batches):
        words, seen = load_words(path), Counter()
        task = TaskContext.get().partitionId()
        for batch in blocks(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.texts(batch.column("text").to_pylist())):
                ids += last
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    size = len(part) // 4
                    rows.append((doc_id, piece, at // 4, size, zlib.crc32(part), task, seen[size]))
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 5))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "turn"])

    pieces = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, turn long"))
    # One row per length and task: ranks go on from task to task.
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = by_task.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    counts = {size: n for size, n in by_task.groupBy("length").agg(F.sum("n")).collect()}  # at most `length` rows

    used, sequences, places = Counter(), 0, []
    for filling, times in plan_sequences(counts, length, effort):
        offset = 0
        for size, copies in filling:
            places.append((size << 44 | used[size], copies, sequences, offset))
            used[size] += copies * times
            offset += size * copies
        sequences += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)

    def place(batches):
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            key = size << 44 | rank
            first, copies, sequence, offset = table[np.searchsorted(table[:, 0], key, side="right") - 1].T
            turn = key - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + turn // copies), pa.array(offset + turn % copies * size)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("turn") + F.col("before")).alias("rank")
    ).mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
