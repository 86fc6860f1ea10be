"""Groups of spelling variants: rare words one letter away from a much more frequent word.

Words are arranged in a trie by how often each group of letters occurs in them, one group a
level. A word that differs by one inserted, deleted or replaced letter has one occurrence
more in at most one group (a surplus), and one less in at most one other (a deficit). A
depth-first search of the trie that may spend one of each therefore reaches every such word;
the few words in the leaves that it reaches are then compared letter by letter.

The trie is cut into blocks of equal numbers of words. Each word searches only those blocks
that its budget can lead to, and the words of one block search together, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.graph import cut_lineage
from wavelake.llm.ranking import with_positions
from wavelake.llm.words import LOWER, hash_spans, split_words, text_chunks

#: Levels of the trie: letters by how common they are in European languages. A letter's group is
#: its code point modulo 32, so an accented letter shares the group of some other letter.
_LEVELS = np.array([ord(c) % 32 for c in "eaisnrtolucdmpgbfhvyqkwxzj"] + [0, 27, 28, 29, 30, 31])
_GROUPS, _MOST = 32, 14
_ROUTED = 10
BLOCK_WORDS = 16_384
_PAIRS_AT_ONCE = 1 << 18
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[97:123] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


def _crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, where ``before`` is that of what precedes it."""
    table, state, rows, at = _crc_table(), ~before.astype(np.uint32), np.arange(len(start)), start.copy()
    while len(rows):
        now = state[rows]
        state[rows] = table[(now ^ data[at]) & 0xFF] ^ (now >> np.uint32(8))
        more = at + 1 < end[rows]
        rows, at = rows[more], at[more] + 1
        if len(rows) < 64:  # a few long ones
            for i, a in zip(rows.tolist(), at.tolist()):
                state[i] = ~np.uint32(crc32(data[a : end[i]].tobytes(), int(~state[i])))
            break
    return ~state


def count_words(docs: DataFrame, damage: int | None = None) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in the texts,
    with A-Z in lower case. A null text counts as empty.

    With ``damage``, a letter is left out of about one of so many words of each document, chosen
    by a checksum of ``doc_id`` and word: a trial of how well the grouping finds misspelt words.
    Without a ``doc_id``, nothing is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            lowered = split_words(batch["text"], LOWER)
            # U+00C0 to U+00FF are 0xC3 and one more byte.
            lead = lowered.data == 0xC3
            letter = _IS_LETTER[lowered.data] | lead
            letter[1:] |= lead[:-1]
            spaced = np.where(letter, lowered.data, np.uint8(0x20))
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(lowered.offsets), pa.py_buffer(spaced)])
            words, changed = split_words(texts), []
            counted = np.ones(len(words), bool)
            if damage:
                names = [x and x.encode() + b":" for x in batch["doc_id"].to_pylist()]
                prefix = np.array([crc32(x or b"") for x in names], np.uint32)
                sums = _crc32(words.data, words.start, words.end, prefix[words.text])
                named = np.array([x is not None for x in names], bool)
                for i in np.flatnonzero((sums % np.uint32(damage) == 0) & named[words.text]).tolist():
                    word = words.data[words.start[i] : words.end[i]].tobytes().decode()
                    at = int(sums[i]) % len(word)
                    changed.append(word[:at] + word[at + 1 :])
                    counted[i] = False
            _, first, n = np.unique(hash_spans(words.data, words.start, words.end)[counted], return_index=True, return_counts=True)
            start, end = words.start[counted][first].tolist(), words.end[counted][first].tolist()
            raw = words.data.tobytes()
            found = [raw[a:b] for a, b in zip(start, end)] + [x.encode() for x in changed]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array([*n.tolist(), *[1] * len(changed)], pa.int64())], ["word", "n"])

    name = F.col("doc_id").cast("string") if damage else F.lit(None).cast("string")
    return docs.select(name.alias("doc_id"), "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.array([len(w) for w in words], np.int64)


def _letter_counts(words: list[str]) -> np.ndarray:
    """One row of counts for each word, by level. Counts above ``_MOST`` are equal, which never
    takes two words further apart."""
    points, sizes = _code_points(words)
    cells = np.repeat(np.arange(len(words)), sizes) * _GROUPS + np.argsort(_LEVELS)[points % _GROUPS]
    counts = np.bincount(cells, minlength=len(words) * _GROUPS).reshape(-1, _GROUPS)
    return np.minimum(counts, _MOST).astype(np.uint8)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _letter_counts(batch["word"].to_pylist())
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array([row.tobytes() for row in counts], pa.binary())], ["word", "n", "counts"])


def _upper_key(counts: np.ndarray) -> np.ndarray:
    """The first levels of each row as one number that sorts as they do, four bits a level."""
    return counts[:, :_ROUTED].astype(np.int64) @ (1 << 4 * np.arange(_ROUTED)[::-1])


def _route(first_keys: np.ndarray):
    """Each word for every block of the trie that its search can reach. ``first_keys`` has the upper
    levels of each block's first word. As each pair is to be found once, from the word that has
    fewer of the first letter group in which they differ, a search spends its surplus first."""
    unit = [1 << 4 * i for i in range(_ROUTED)]
    steps = [(0, 0), *((up, 0) for up in unit), *((up, down) for i, up in enumerate(unit) for down in unit[:i])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, found = _upper_key(np.frombuffer(b"".join(batch["counts"].to_pylist()), np.uint8).reshape(-1, _GROUPS)), []
            for up, down in steps:
                rows = np.flatnonzero(key // down % 16) if down else np.arange(len(key))  # where there is a letter to lose
                near = key[rows] + up - down
                low = np.maximum(np.searchsorted(first_keys, near, "left") - 1, 0)
                which, block = _ranges(low, np.searchsorted(first_keys, near, "right"))
                found.append(rows[which] * len(first_keys) + block)
            row, block = np.divmod(np.unique(np.concatenate(found)), len(first_keys))
            words = batch.select(["word", "n"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(block), *words.columns], ["block", "word", "n"])

    return run


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to its ``high``, after the number of the range."""
    n = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) + (low - np.cumsum(n) + n)[which]


class _Trie:
    """Words by letter counts. Nodes of a level are numbered from left to right: ``first[level]``
    has the first child of each, and ``count[level]`` the letter count that leads to each child;
    ``child[level]`` has for each node and count the child, or -1. The words of leaf i are
    ``order[leaf[i]]`` up to ``order[leaf[i + 1]]``."""

    def __init__(self, words: list[str]):
        counts = _letter_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.first, self.count, self.child = [], [], []
        begin, new = np.zeros(min(1, len(words)), np.int64), np.zeros(len(words), bool)
        new[:1] = True
        for level in range(_GROUPS):
            new[1:] |= counts[1:, level] != counts[:-1, level]
            below = np.flatnonzero(new)
            first = np.append(np.searchsorted(below, begin), len(below))
            count = counts[below, level].astype(np.int64)
            child = np.full((len(begin), _MOST + 2), -1, np.int32)
            child[np.repeat(np.arange(len(begin)), np.diff(first)), count] = np.arange(len(below))
            self.first.append(first)
            self.count.append(count)
            self.child.append(child.ravel())
            begin = below
        self.leaf = np.append(begin, len(words))


def _search(words: _Trie, trie: _Trie, a: np.ndarray, b: np.ndarray, spent: np.ndarray, level: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Depth first, from pairs of nodes ``a`` of ``words`` and ``b`` of ``trie``: the pairs of leaves
    within the budget. ``spent``: 0 nothing, 1 the surplus, 2 also the deficit."""
    if level == _GROUPS:
        yield a, b, spent
        return
    for at in range(0, len(a), _PAIRS_AT_ONCE):
        some = slice(at, at + _PAIRS_AT_ONCE)
        pair, below = _ranges(words.first[level][a[some]], words.first[level][a[some] + 1])
        used, same = spent[some][pair], b[some][pair] * (_MOST + 2) + words.count[level][below]
        found = []
        for change, rows in ((0, slice(None)), (1, np.flatnonzero(used == 0)), (-1, np.flatnonzero((used == 1) & (words.count[level][below] > 0)))):
            under = trie.child[level][same[rows] + change]
            hit = under >= 0
            found.append((below[rows][hit], under[hit], used[rows][hit] + abs(change)))
        yield from _search(words, trie, *map(np.concatenate, zip(*found)), level + 1)


class _Letters:
    """Code points of words, to compare many pairs at once."""

    def __init__(self, words: list[str]):
        self.points, self.size = _code_points(words)
        self.begin = np.cumsum(self.size) - self.size


def _one_letter_apart(a: _Letters, i: np.ndarray, b: _Letters, j: np.ndarray) -> np.ndarray:
    """Whether words ``i`` of ``a`` and ``j`` of ``b``, which differ, do so by one letter."""
    short = np.minimum(a.size[i], b.size[j])
    close = abs(a.size[i] - b.size[j]) <= 1
    equal = np.zeros(len(i), np.int64)  # letters that agree from the front, and then from the back
    for forward in (True, False):
        rows, step = np.flatnonzero(close), 0
        while len(rows := rows[equal[rows] < short[rows]]):
            x, y = i[rows], j[rows]
            at = (a.begin[x] + step, b.begin[y] + step) if forward else (a.begin[x] + a.size[x] - 1 - step, b.begin[y] + b.size[y] - 1 - step)
            rows, step = rows[a.points[at[0]] == b.points[at[1]]], step + 1
            equal[rows] += 1
    return close & (equal >= short - (a.size[i] == b.size[j]))


def _best(words: np.ndarray, near: np.ndarray, n: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each of ``words`` once, with its number of ``near`` words and the most frequent of these."""
    order = np.lexsort((rank[near], -n[near], words))
    word, at, count = np.unique(words[order], return_index=True, return_counts=True)
    return word, count, near[order[at]]


def _near_words(searching: pa.Table, members: pa.Table) -> pa.Table:
    """For the words of one block of the trie and for those that search it: how many near words each
    has found, and the most frequent of these. Each member is also returned without any."""
    both = pa.concat_tables([searching, members.select(searching.column_names)])
    n, texts, shift = both["n"].to_numpy(), both["word"].to_pylist(), searching.num_rows
    rank = pc.rank(both["word"].combine_chunks(), tiebreaker="dense").to_numpy()
    sides = texts[:shift], texts[shift:]
    (words, trie), letters = map(_Trie, sides), [_Letters(x) for x in sides]
    root = np.zeros(min(1, shift, members.num_rows), np.int64)
    pairs = [(root[:0], root[:0])]
    for a, b, spent in _search(words, trie, root, root, root):
        # All words of the one leaf with all words of the other.
        pair, all_i = _ranges(words.leaf[a], words.leaf[a + 1])
        low, high = trie.leaf[b[pair]], trie.leaf[b[pair] + 1]
        ends = np.cumsum(high - low)
        for some in np.split(np.arange(len(pair)), np.searchsorted(ends, np.arange(_PAIRS_AT_ONCE, ends[-1] if len(ends) else 0, _PAIRS_AT_ONCE))):
            row, j = _ranges(low[some], high[some])
            i, j, found = words.order[all_i[some][row]], trie.order[j], spent[pair[some][row]]
            once = (found > 0) | (rank[i] < rank[shift + j])  # with equal counts, each of two finds the other
            i, j = i[once], j[once]
            near = _one_letter_apart(letters[0], i, letters[1], j)
            pairs.append((i[near], shift + j[near]))
    i, j = map(np.concatenate, zip(*pairs))
    alone = np.arange(shift, len(texts))
    word, count, form = map(np.concatenate, zip(_best(i, j, n, rank), _best(j, i, n, rank), (alone, alone * 0, alone)))
    form = pa.array(form, mask=count == 0)
    return pa.table([both["word"].take(pa.array(word)), pa.array(n[word]), pa.array(count), both["n"].take(form), both["word"].take(form)], ["word", "n", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """Every ``word``, which must occur once, with ``n``, the number ``n_near`` of words that differ
    from it by exactly one inserted, deleted or replaced letter, and the one of largest ``n`` among
    these, ``form`` (the first in code-point order of equally frequent ones), and its ``form_n``."""
    counted = words.select("word", "n").mapInArrow(_add_counts, "word string, n long, counts binary")
    placed = with_positions(counted, [], ["counts", "word"]).withColumn("block", F.expr(f"position div {BLOCK_WORDS}"))
    first = placed.where(f"position % {BLOCK_WORDS} = 0").orderBy("block").select("counts").collect()
    keys = _upper_key(np.frombuffer(b"".join(x.counts for x in first), np.uint8).reshape(-1, _GROUPS))
    searching = cut_lineage(placed.select("word", "n", "counts").mapInArrow(_route(keys), "block long, word string, n long"))
    # A block that very many words search is searched in several parts.
    parts = searching.groupBy("block").agg(F.expr(f"1 + count(*) div {16 * BLOCK_WORDS}").alias("parts")).select(F.col("block").alias("of"), "parts")
    some = searching.join(parts, F.col("block") == F.col("of")).select("block", F.expr("pmod(hash(word), parts)").alias("part"), "word", "n")
    members = placed.join(parts, F.col("block") == F.col("of")).select(F.col("block").alias("in"), F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("in_part"), "word", "n")
    found = some.groupBy("block", F.col("part").cast("int")).cogroup(members.groupBy("in", "in_part")).applyInArrow(
        lambda a, b: _near_words(a.select(["word", "n"]), b), "word string, n long, n_near long, form_n long, form string"
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    summed = found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return summed.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``root``: where the forms lead to from each word. Each round doubles the steps taken."""
    state, left = cut_lineage(forms.withColumn("root", F.coalesce("form", "word"))), None
    while left != 0:
        after = state.where("root != word").select(F.col("word").alias("from"), F.col("root").alias("to"))
        state = cut_lineage(state.join(after, F.col("root") == F.col("from"), "left").select(*forms.columns, F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved")))
        left = state.where("moved").count()
        state = state.drop("moved")
    return state


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Words with their near words, as ``near_words`` tells, and the ``root`` of their group.

    A word is a variant of its most frequent near word if that is at least ``times`` (2 or more) as
    frequent; else ``form`` and ``form_n`` are null. Forms are followed to the last one, the root.
    """
    found = near_words(words)
    variant = F.col("form_n") >= times * F.col("n")
    return _with_roots(found.select("word", "n", "n_near", *[F.when(variant, F.col(c)).alias(c) for c in ("form", "form_n")]))


def spelling_variants(spark: SparkSession, folder: str, damage: int = 97, letters: int = 5, times_seen: int = 3) -> DataFrame:
    """Spelling variants among all words of the documents that have enough letters and occur often
    enough, with some made-up misspellings to see how many the grouping brings back."""
    words = count_words(spark.read.parquet(f"{folder}/documents.parquet"), damage)
    common = words.where((F.length("word") >= letters) & (F.col("n") >= times_seen))
    return group_variants(common).select("word", "form", "root", "n", "n_near", "form_n")
