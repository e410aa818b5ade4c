"""Spelling variants: groups words one edit apart under the most frequent of them.

A word is a point: how often each letter occurs in it.  One edit moves the point by at most
two (a replaced letter takes one count and adds another) or by one (an inserted letter).  A
k-d tree for each word length, fitted on a bounded sample of words, cuts the points into
cells; every word is then sent to its own cell and to those cells that one edit can reach.
Within a cell a finer tree narrows the search in the same way, and the order of the letters
decides.  A pair meets in one cell only, so each is found once.

Words with the same letters share a point, which no tree splits: they are compared in blocks,
so memory stays bounded.  Null words are left out, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import LOWER, UPPER, saved, whole_text

#: Words that the trees are fitted on; every word is indexed.
SAMPLE_WORDS = 100_000
#: Words meant for one cell, and points for one leaf of a cell's own tree.
CELL_WORDS = 4_000
LEAF_POINTS = 24
#: Letters are counted by their code modulo this: a-z stay apart, others may share a count.
COUNTS = 32
#: Pairs of words compared at once.
BLOCK = 2_000_000

PAIRS = "word string, n long, near string, near_n long"
CELLS = "length int, cell int, home boolean, word string, n long"


def document_words(docs: DataFrame, *kept: str) -> DataFrame:
    """One row for each run of Latin letters in the texts, with A-Z in lower case, as ``word``."""
    runs = F.regexp_extract_all(F.translate(whole_text(), UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(*kept, F.explode(runs).alias("word"))


def count_words(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Distinct words of at least ``shortest`` characters that occur ``least`` times or more, as ``n``."""
    long = words.filter(F.length("word") >= shortest)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def letter_codes(words) -> np.ndarray:
    """Words of equal length as a matrix of code points."""
    return np.array(words, f"<U{len(words[0])}").view("<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    cells = np.arange(len(codes))[:, None] * COUNTS + codes % COUNTS
    return np.bincount(cells.ravel(), minlength=len(codes) * COUNTS).reshape(-1, COUNTS).astype("i4")


def grow(points: np.ndarray, most: int, rows: np.ndarray | None = None):
    """A k-d tree: (letter, count, points up to the count, points above it), or a leaf's rows."""
    rows = np.arange(len(points)) if rows is None else rows
    if len(rows) > most:
        letter = int(points[rows].var(0).argmax())
        column = points[rows, letter]
        cut = min(int(np.median(column)), int(column.max()) - 1)
        low = column <= cut
        if low.any():
            return letter, cut, grow(points, most, rows[low]), grow(points, most, rows[~low])
    return rows


def reach(tree, points: np.ndarray, rows: np.ndarray, more: np.ndarray, less: np.ndarray) -> Iterator[tuple]:
    """(leaf, rows whose points reach it) where a point may gain one letter if ``more`` and lose one if ``less``."""
    if not len(rows):
        return
    if not isinstance(tree, tuple):
        yield tree, rows
        return
    letter, cut, low, high = tree
    count = points[rows, letter]
    under = count <= cut
    rises, falls = under & more & (count == cut), ~under & less & (count == cut + 1)
    into = under | falls
    yield from reach(low, points, rows[into], more[into], (less & ~falls)[into])
    into = ~under | rises
    yield from reach(high, points, rows[into], (more & ~rises)[into], less[into])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows differ by one letter, replaced or (where ``b`` is longer) inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    start = np.cumprod(a == b[:, :-1], axis=1).sum(1)
    end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= a.shape[1]


def gathered(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct points, the rows in their order, and where each point's rows start and how many they are."""
    distinct, point, sizes = np.unique(points, axis=0, return_inverse=True, return_counts=True)
    return distinct, np.argsort(point.ravel(), kind="stable"), np.cumsum(sizes) - sizes, sizes


def pairs_within(asked: np.ndarray, homes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``asked`` and of ``homes``, matrices of code points, that are one edit apart."""
    longer = homes.shape[1] > asked.shape[1]
    points, order, starts, sizes = gathered(letter_counts(homes))
    from_points, from_order, from_starts, from_sizes = gathered(letter_counts(asked))
    free = np.ones(len(from_points), bool)
    for leaf, rows in reach(grow(points, LEAF_POINTS), from_points, np.arange(len(from_points)), free, free & (not longer)):
        apart = np.abs(from_points[rows][:, None] - points[leaf]).sum(2)
        i, j = np.nonzero(apart <= (1 if longer else 2))
        i, j = rows[i], leaf[j]
        ends = np.cumsum(from_sizes[i] * sizes[j])
        for first in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
            at = np.arange(first, min(first + BLOCK, ends[-1]))
            pair = np.searchsorted(ends, at, side="right")
            within = at - (ends - from_sizes[i] * sizes[j])[pair]
            a = from_order[from_starts[i[pair]] + within // sizes[j[pair]]]
            b = order[starts[j[pair]] + within % sizes[j[pair]]]
            near = one_edit(asked[a], homes[b])
            yield a[near], b[near]


def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Pairs of words in a cell one edit apart; visitors are not compared with each other."""
    homes = cell[cell.home]
    found = []
    if len(homes):
        length = len(homes.word.iloc[0])
        codes = letter_codes(homes.word.tolist())
        visits = cell[~cell.home]
        shorter = visits.word.str.len() < length
        for group in (pd.concat([homes, visits[~shorter]]), visits[shorter]):
            if not len(group):
                continue
            same = len(group.word.iloc[0]) == length
            for a, b in pairs_within(letter_codes(group.word.tolist()), codes):
                once = (a < b) | (a >= len(homes)) | (not same)
                one, other = group.iloc[a[once]], homes.iloc[b[once]]
                found.append(pd.DataFrame({
                    "word": one.word.values, "n": one.n.values, "near": other.word.values, "near_n": other.n.values,
                }))
    return pd.concat(found) if found else pd.DataFrame(columns=["word", "n", "near", "near_n"])


def cell_trees(words: DataFrame) -> dict[int, tuple]:
    """For each word length a tree whose leaves are numbered cells, fitted on a sample of the words."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = words.select("word").sample(share, 7).toPandas().word
    most = max(8, int(CELL_WORDS * share))

    def numbered(tree):
        return (*tree[:2], *map(numbered, tree[2:])) if isinstance(tree, tuple) else int(tree[0])

    return {
        int(length): numbered(grow(letter_counts(letter_codes(group.tolist())), most))
        for length, group in sample.groupby(sample.str.len())
    }


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (distinct ``word``, ``n``) one edit apart, once, with both counts."""
    trees = cell_trees(words)

    def visits(group: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
        points = letter_counts(letter_codes(group.word.tolist()))
        rows, free = np.arange(len(points)), np.ones(len(points), bool)
        own = np.zeros(len(points), int)
        for cell, at in reach(trees.get(length, 0), points, rows, ~free, ~free):
            own[at] = cell
            yield group.iloc[at].assign(length=length, cell=cell, home=True)
        for cell, at in reach(trees.get(length, 0), points, rows, free, free):
            yield group.iloc[at[own[at] < cell]].assign(length=length, cell=cell, home=False)
        for cell, at in reach(trees.get(length + 1, 0), points, rows, free, ~free):
            yield group.iloc[at].assign(length=length + 1, cell=cell, home=False)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch.word.str.len()):
                yield pd.concat(visits(group, int(length)))[["length", "cell", "home", "word", "n"]]

    return words.select("word", "n").mapInPandas(deal, CELLS).groupBy("length", "cell").applyInPandas(search_cell, PAIRS)


def follow(links: DataFrame) -> DataFrame:
    """The last ``root`` of each word's chain of links; each round doubles the steps taken."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root").isEmpty():
            return links
        links = saved(
            links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots"
        )


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Each word of ``counts`` (distinct ``word``, ``n``) with its usual form.

    The form is the most frequent word one edit away, the first in code-point order among
    equals, if it occurs at least ``times`` as often; ``root`` is where the forms lead in the end.
    """
    counts = saved(counts.filter("word is not null and word != ''").select("word", "n"), "spelling-words")
    pairs = saved(near_words(counts), "spelling-pairs")
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    usual = F.when(F.col("near_n") >= times * F.col("n"), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = saved(
        pairs.unionByName(turned).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(usual).alias("form")), "spelling-near",
    )
    roots = follow(near.filter("form is not null").select("word", F.col("form.word").alias("root")))
    return (
        counts.join(near, "word", "left").join(roots, "word", "left")
        .select(
            "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("form.n")).alias("form_n"),
        )
    )
