"""Grouping the spelling variants of words.

Two words are near if they differ by exactly one inserted, deleted or replaced letter. Such an
edit changes the counts of a word's letters by two at most in total. Words are therefore points
whose coordinates are their letter counts, and k-d trees over these points, one for each word
length, answer which words lie within that distance of another. Boxes that are too far away are
pruned whole. The few words that remain are compared letter by letter.

The upper levels of each tree deal the words out to Spark's tasks. They are laid by a sample of
``SAMPLE_WORDS`` words, which decides only how evenly the work is spread. Every word lies in one
cell and asks in all cells that the distance reaches, in the trees of its own length and of the
next shorter and longer one. The lower levels are built and searched within a cell.

Words may hold any characters up to U+00FF. Null texts have no words; null words are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLE_WORDS = 200_000
CELL_WORDS = 20_000
LEAF_WORDS = 24
PAIRS_AT_ONCE = 1 << 18
LETTERS = 48


def words(docs: DataFrame, keep: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Every run of letters in the texts, once for each time it occurs; A-Z become a-z."""
    found = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(WORD), 0)
    return docs.select(*keep, F.explode(found).alias("word"))


def frequent_words(found: DataFrame, least_letters: int = 6, least: int = 5) -> DataFrame:
    """(word, n) for words of some length that occur often enough."""
    return (found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word. Rare letters share places, which only weakens pruning."""
    n, length = codes.shape
    place = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (LETTERS - 26)).astype(np.int64)
    flat = np.bincount((np.arange(n)[:, None] * LETTERS + place).ravel(), minlength=n * LETTERS)
    return np.minimum(flat, 255).astype(np.int16).reshape(n, LETTERS)


def _codes(group: Sequence[bytes]) -> np.ndarray:
    """Words of one length as rows of characters."""
    return np.frombuffer(b"".join(group), np.uint8).reshape(len(group), -1)


class Tree:
    """The upper levels of a k-d tree: node i splits at ``at[i]`` of letter ``letter[i]`` into the
    nodes ``low[i]`` and ``low[i] + 1``, or is cell ``-1 - low[i]``."""

    def __init__(self, counts: np.ndarray, most: int):
        self.letter, self.at, self.low = [0], [0], [-1]
        todo, cells = [(0, counts)], 0
        while todo:
            node, here = todo.pop()
            split = _widest_split(here) if len(here) > most else None
            if split is None:
                self.low[node] = -1 - cells
                cells += 1
                continue
            self.letter[node], self.at[node] = split
            self.low[node] = len(self.low)
            below = here[:, split[0]] <= split[1]
            todo += [(len(self.low), here[below]), (len(self.low) + 1, here[~below])]
            for values in (self.letter, self.at, self.low):
                values += [0, 0]
        self.letter, self.at, self.low = map(np.array, (self.letter, self.at, self.low))

    def cells(self, counts: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(word, cell) for all cells within ``reach`` of a word."""
        word, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        left, out = np.full(len(counts), reach), []
        while len(word):
            end = self.low[node] < 0
            out.append((word[end], -1 - self.low[node[end]]))
            word, node, left = word[~end], node[~end], left[~end]
            over = counts[word, self.letter[node]] - self.at[node]  # above 0: lies in the upper half
            home = self.low[node] + (over > 0)
            away = np.where(over > 0, over, 1 - over)
            near = away <= left
            word = np.concatenate([word, word[near]])
            node = np.concatenate([home, (2 * self.low[node] + 1 - home)[near]])
            left = np.concatenate([left, (left - away)[near]])
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (word, node)


def _widest_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that halve the words best; None if all words have the same letters."""
    best, found = 0, None
    for letter in range(counts.shape[1]):
        sizes = np.cumsum(np.bincount(counts[:, letter]))
        even = np.minimum(sizes, len(counts) - sizes)
        at = int(even.argmax())
        if even[at] > best:
            best, found = even[at], (letter, at)
    return found


def near_pairs(asking: np.ndarray, stored: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (position in ``asking``, position in ``stored``) of near words, in parts.

    Each array holds words of one length as rows of characters; the lengths differ by one at most.
    """
    apart = asking.shape[1] - stored.shape[1]
    reach = 1 if apart else 2
    points, questions = letter_counts(stored), letter_counts(asking)
    tree = Tree(points, LEAF_WORDS)
    word, leaf = tree.cells(points, 0)
    order = word[np.argsort(leaf, kind="stable")]
    size = np.bincount(leaf)
    start = np.cumsum(size) - size
    # Boxes around the words of each leaf are tighter than the splits above them.
    low = np.minimum.reduceat(points[order], start)
    high = np.maximum.reduceat(points[order], start)
    for begin in range(0, len(asking), 8192):
        some = questions[begin:begin + 8192]
        a, leaf = tree.cells(some, reach)
        for k in range(0, len(a), PAIRS_AT_ONCE):
            x, box = a[k:k + PAIRS_AT_ONCE], leaf[k:k + PAIRS_AT_ONCE]
            outside = np.maximum(some[x] - high[box], 0) + np.maximum(low[box] - some[x], 0)
            x, box = (v[outside.sum(1) <= reach] for v in (x, box))
            ends = np.cumsum(size[box])
            for first, last in _parts(ends, PAIRS_AT_ONCE):
                n = size[box[first:last]]
                mine = np.repeat(x[first:last], n)
                other = order[np.repeat(start[box[first:last]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                close = np.abs(some[mine] - points[other]).sum(1) <= reach
                mine, other = mine[close] + begin, other[close]
                near = _one_edit(asking[mine], stored[other], apart)
                yield mine[near], other[near]


def _parts(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence with these running totals into parts of about ``most``."""
    first = done = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, done + most, "right")))
        yield first, last
        first, done = last, ends[last - 1]


def _one_edit(a: np.ndarray, b: np.ndarray, apart: int) -> np.ndarray:
    if not apart:
        return (a != b).sum(1) == 1
    if apart < 0:
        a, b = b, a
    # The longer word is the other with one letter more if what they share from both ends covers it.
    shared = b.shape[1]
    front = np.cumprod(a[:, :-1] == b, axis=1).sum(1, np.int64)
    back = np.cumprod((a[:, 1:] == b)[:, ::-1], axis=1).sum(1, np.int64)
    return front + back >= shared


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, nearest) for words with near ones: how many there are, and the most frequent
    as (n, word), ties going to the first in code-point order. Takes distinct ``word`` with ``n``."""
    spark = vocabulary.sparkSession
    total = vocabulary.count()
    sample = vocabulary.select("word").sample(min(1.0, SAMPLE_WORDS / max(total, 1)), seed=5).toPandas()["word"]
    share = max(len(sample), 1) / max(total, 1)
    trees = {}
    for length, group in sample.groupby(sample.str.len()):
        trees[length] = Tree(letter_counts(_codes([w.encode("latin-1") for w in group])), max(int(CELL_WORDS * share), 1))
    shared = spark.sparkContext.broadcast(trees)
    single = Tree(np.zeros((0, LETTERS), np.int16), 1)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pd.DataFrame({"word": [w.encode("latin-1") for w in batch.column("word").to_pylist()],
                                  "n": batch.column("n").to_numpy()})
            for length, group in found.groupby(found["word"].str.len()):
                counts = letter_counts(_codes(group["word"]))
                for of in (length - 1, length, length + 1):
                    tree = shared.value.get(of, single)
                    word, cell = tree.cells(counts, 2 if of == length else 1)
                    if of == length:
                        mine, home = tree.cells(counts, 0)
                        own = np.empty(len(counts), np.int64)
                        own[mine] = home
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(word), of), pa.int32()), pa.array(cell, pa.int32()),
                        pa.array(group["word"].to_numpy()[word].tolist(), pa.binary()), pa.array(group["n"].to_numpy()[word], pa.int64()),
                        pa.array(own[word] == cell if of == length else np.zeros(len(word), bool))],
                        ["length", "cell", "word", "n", "stored"])

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("n", pa.int64()), ("nearest", pa.string())])

    def search(cell: pa.Table) -> pa.Table:
        group = cell.to_pandas()
        stored = group[group["stored"]]
        out: dict[str, list] = {"word": [], "n_near": [], "n": [], "nearest": []}
        if not len(stored):
            return pa.table(out, schema)
        codes, often = _codes(stored["word"]), stored["n"].to_numpy()
        # Among equally frequent words the first in code-point order counts.
        rank = np.empty(len(stored), np.int64)
        rank[np.lexsort((np.argsort(np.argsort(stored["word"].to_numpy())), -often))] = np.arange(len(stored))
        by_rank = np.argsort(rank)
        for _, asking in group.groupby(group["word"].str.len()):
            n_near, best = np.zeros(len(asking), np.int64), np.full(len(asking), len(stored))
            for mine, other in near_pairs(_codes(asking["word"]), codes):
                n_near += np.bincount(mine, minlength=len(asking))
                np.minimum.at(best, mine, rank[other])
            some = n_near > 0
            nearest = by_rank[best[some]]
            out["word"] += [w.decode("latin-1") for w in asking["word"].to_numpy()[some]]
            out["n_near"] += n_near[some].tolist()
            out["n"] += often[nearest].tolist()
            out["nearest"] += [w.decode("latin-1") for w in stored["word"].to_numpy()[nearest]]
        return pa.table(out, schema)

    found = (vocabulary.where(F.col("word").isNotNull()).select("word", "n")
             .mapInArrow(deal, "length int, cell int, word binary, n long, stored boolean").groupBy("length", "cell")
             .applyInArrow(search, "word string, n_near long, n long, nearest string"))
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("nearest").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("nearest"))


def variants(vocabulary: DataFrame, factor: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``vocabulary`` (word, n).

    ``form`` is the most frequent near word if it occurs ``factor`` times as often, else null.
    ``root`` is where following the forms ends: the word itself if it has none.
    """
    checkpoint_root(vocabulary.sparkSession)
    vocabulary = vocabulary.checkpoint()
    near = near_words(vocabulary).withColumnRenamed("word", "_word")
    found = vocabulary.join(near, vocabulary["word"] == near["_word"], "left")
    is_form = F.col("nearest.n") >= factor * F.col("n")
    found = found.select("word", F.when(is_form, F.col("nearest.word")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("nearest.n")).alias("form_n")
                         ).checkpoint()
    # Each round doubles the steps that are followed. Counts grow along a chain, so it is short.
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        step = roots.join(further, roots["root"] == further["_at"], "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")).checkpoint()
        roots = step.drop("moved")
        if not step.where("moved").head(1):
            break
    roots = roots.withColumnRenamed("word", "_word")
    return found.join(roots, found["word"] == roots["_word"], "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
