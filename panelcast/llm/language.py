"""Language identification by rank-order profiles of letter sequences.

The ``PROFILE`` most frequent sequences of one to three letters of a language, in order, are
its profile.  A document's own sequences are ranked alike, and its distance to a language adds
up how many places each sequence is out of place; one that the language's profile lacks
counts as far as a profile is long.  The nearest language wins.

Texts are read whole, in lower case; everything but letters is a word border, and sequences
mark where words begin and end.  Counts of all learned documents are summed by Spark, so a
language that most documents share needs no more memory than a rare one.  Null texts and
texts without a letter are ``und`` with score 0, as is every text if nothing was learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
UNKNOWN = "und"
#: Characters whose sequences are counted at once, so that memory does not grow with a text.
BLOCK = 1_000_000
#: Bits of a code point, three of which fit a signed 64-bit number.
BITS = 21


class Sequences:
    """Counts the distinct sequences of one to three letters of a text.

    Each is packed into a number.  A sequence may begin or end with one word border, but has
    a letter and no border inside.
    """

    def __init__(self):
        self.letters = np.array([c if chr(c).isalpha() else 0 for c in range(0x3000)], "i8")

    def codes(self, text: str) -> np.ndarray:
        """Code points, with 0 for all but letters."""
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype("i8")
        rare = codes >= len(self.letters)
        codes[~rare] = self.letters[codes[~rare]]
        codes[rare] = [c if chr(c).isalpha() else 0 for c in codes[rare].tolist()]
        return codes

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        text = f" {text.lower()}  "
        grams, counts = [], []
        for start in range(0, len(text) - 2, BLOCK):
            codes = self.codes(text[start:start + BLOCK + 2])
            a, b, c = codes[:-2], codes[1:-1], codes[2:]
            one = a[a > 0]
            two = (a << BITS | b)[(a > 0) | (b > 0)]
            three = (a << 2 * BITS | b << BITS | c)[(b > 0) & ((a > 0) | (c > 0))]
            # Bits above their letters tell the shorter sequences from the longer ones.
            found = np.unique(np.concatenate([one | -1 << 2 * BITS, two | -1 << 2 * BITS + 1, three]), return_counts=True)
            grams.append(found[0])
            counts.append(found[1])
        distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
        return distinct, np.bincount(at, np.concatenate(counts)).astype("i8")


def language_profiles(examples: DataFrame, size: int = PROFILE) -> DataFrame:
    """The ``size`` most frequent sequences of each ``lang`` as ``gram`` with their ``rank`` from 0.

    Rows without text or language teach nothing; ties go to the smaller number.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = Sequences()
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                grams, counts = sequences("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counted = examples.select("lang", "text").dropna().mapInPandas(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= size).select("lang", "gram", (F.col("rank") - 1).alias("rank"))


class Profiles:
    """Finds the nearest of a few language profiles."""

    def __init__(self, profiles: pd.DataFrame, size: int):
        self.size, self.sequences = size, Sequences()
        self.langs = sorted(profiles.lang.unique())
        self.grams = np.unique(profiles.gram.to_numpy("i8"))
        # A row for each sequence and one for all others, which are in no profile.
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1)
        column = np.searchsorted(self.langs, profiles.lang)
        self.ranks[np.searchsorted(self.grams, profiles.gram), column] = profiles["rank"]

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language, and by which share of the second-best distance it is nearer."""
        grams, counts = self.sequences(text or "")
        if not self.langs or not len(grams):
            return UNKNOWN, 0.0
        top = grams[np.lexsort((grams, -counts))[:self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        places = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None]))
        distance = places.sum(0)
        best = int(distance.argmin())
        others = np.delete(distance, best)
        second = others.min() if len(others) else self.size * len(top)
        return self.langs[best], float(1 - distance[best] / second) if second else 0.0


def identify_languages(docs: DataFrame, profiles: DataFrame, *kept: str, size: int = PROFILE) -> DataFrame:
    """The columns ``kept`` of ``docs`` with ``lang_pred`` and ``score``, judged by ``text`` alone.

    ``profiles`` go to every worker: ``size`` rows for each language.
    """
    table = profiles.toPandas()
    fields = [docs.schema[name] for name in kept]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields], "lang_pred string", "score double"])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Profiles(table, size)
        for batch in batches:
            found = [known.nearest(text) for text in batch.pop("text")]
            yield batch.assign(lang_pred=[x for x, _ in found], score=[x for _, x in found])

    return docs.select(*kept, "text").mapInPandas(judge, schema)


def language_report(docs: DataFrame) -> DataFrame:
    """The language of every document by profiles of the documents outside the held-out quarter."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    marked = docs.select("doc_id", "lang", "text", held_out.alias("held_out"))
    profiles = language_profiles(marked.filter("not held_out"))
    return identify_languages(marked, profiles, "doc_id", "held_out")
