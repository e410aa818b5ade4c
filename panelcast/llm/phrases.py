"""Phrases whose words occur together more often than apart, mined from parsed texts.

Texts are cut where their own words say so: a word whose checksum ends in zeros ends a chunk
and begins the next.  Equal passages are therefore cut alike wherever they stand, and a table of
distinct chunks with their frequencies replaces the texts.  A chunk goes on for the words that a
phrase from its last own word needs; phrases belong to the chunk that holds their first word, so
what two chunks share is counted once.

Phrases are counted in the distinct chunks, weighted, one length after the other.  A phrase is
only counted if its first and last words without one end were frequent: those are told by a
filter of fixed size, which may pass others but misses none.  Memory and what the workers get
don't grow with the corpus.

A null text is empty, a null language ``und``.  Repeated rows count as often as they stand there.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.columns import LOWER, UPPER, saved, whole_text

#: A 16th of all words begins a chunk, and no chunk has more words of its own than this.
CHUNK = 16
LONGEST_CHUNK = 256
#: Entries kept in a worker before they are passed on.
MOST_COUNTED = 400_000
#: Bytes of chunks whose phrases are counted at once.
COUNTED_BYTES = 10_000_000
#: Size of the filter of frequent phrases, in 64-bit words.
FILTER_WORDS = 1 << 20

END = b"\n"
#: A-Z in lower case, separators of phrases as line ends, tabs as blanks.
PLAIN = bytes.maketrans((UPPER + ".,;:!?\n\x0b\x0c\r\t").encode(), LOWER.encode() + END * 10 + b" ")


class Begins(dict):
    """Whether a word begins a chunk."""

    def __missing__(self, word: bytes) -> bool:
        if len(self) > MOST_COUNTED:
            self.clear()
        value = self[word] = zlib.crc32(word) % CHUNK == 0
        return value


def chunks(words: list[bytes], begins: Begins, shared: int) -> Iterator[bytes]:
    """The chunks of a text; each holds ``shared`` words of the next one, or ends of text."""
    start = 0
    words = words + [END] * shared
    for at in range(1, len(words) - shared):
        if begins[words[at]] or at - start == LONGEST_CHUNK:
            yield b" ".join(words[start:at + shared])
            start = at
    if len(words) > shared:
        yield b" ".join(words[start:])


def counted_by_lang(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """What was counted, which is then forgotten."""
    for lang, found in counts.items():
        yield pa.record_batch({
            "lang": pa.array([lang] * len(found), pa.string()), "text": pa.array(found.keys(), pa.binary()),
            "n": pa.array(found.values(), pa.int64()),
        })
        found.clear()


def parse_batches(batches: Iterator[pa.RecordBatch], shared: int) -> Iterator[pa.RecordBatch]:
    begins = Begins()
    counts: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            plain = text.as_buffer().to_pybytes().translate(PLAIN).replace(END, b" \n ")
            words = [word for word in plain.split(b" ") if word]
            counts[lang].update(chunks(words, begins, shared))
        if sum(map(len, counts.values())) > MOST_COUNTED:
            yield from counted_by_lang(counts)
    yield from counted_by_lang(counts)


def distinct_chunks(docs: DataFrame, longest: int) -> DataFrame:
    """The chunks of all texts, once for each ``lang``, with their frequency ``n``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().cast("binary").alias("text"))
    parsed = texts.mapInArrow(partial(parse_batches, shared=longest - 1), "lang string, text binary, n long")
    return parsed.groupBy("lang", "text").agg(F.sum("n").alias("n"))


def known_phrases(texts: pa.Array, bits: bytes, lang: str) -> np.ndarray:
    """Which phrases the filter ``bits`` holds for a language."""
    seed, every = zlib.crc32(f"{lang} ".encode()), 8 * len(bits)
    codes = np.fromiter((zlib.crc32(text, seed) for text in texts.to_pylist()), "i8", len(texts)) % every
    return np.frombuffer(bits, "u1")[codes >> 3] >> (codes & 7) & 1 > 0


def count_chunks(parsed: pa.Table, lang: str, size: int, longest: int, bits: bytes) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``size`` words that begin in the own part of chunks, and how often each occurs.

    ``at`` holds which phrase begins at each word, or -1.
    """
    lists = pc.split_pattern(parsed["text"], b" ").combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy()
    words = lists.flatten().dictionary_encode()
    ids, words = words.indices.to_numpy().astype("i8"), words.dictionary
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(ids))  # words to the end of the chunk
    texts, at = words, np.where(ids == words.index(END).as_py(), -1, ids)
    last = at
    for more in range(1, size):
        fits = (at >= 0) & (left > more)
        fits[fits] = last[np.flatnonzero(fits) + more] >= 0
        if more == size - 1:
            known = np.append(known_phrases(texts, bits, lang), False)
            fits &= known[at]
            fits[fits] = known[at[np.flatnonzero(fits) + 1]]
        starts = np.flatnonzero(fits)
        pairs, which = np.unique(at[starts] * len(words) + last[starts + more], return_inverse=True)
        texts = pc.binary_join_element_wise(texts.take(pairs // len(words)), words.take(pairs % len(words)), b" ")
        at = np.full(len(ids), -1)
        at[starts] = which
    own = (at >= 0) & (left >= longest)
    return texts, np.bincount(at[own], np.repeat(parsed["n"].to_numpy(), lengths)[own], len(texts)).astype("i8")


def count_batches(
    batches: Iterator[pa.RecordBatch], size: int, longest: int, frequent: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Counts of phrases of ``size`` words, gathered over many chunks at a time."""
    bits = frequent.tobytes() if size > 1 else b""
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            if sum(x.nbytes for x in waiting) < COUNTED_BYTES:
                continue
        if waiting:
            table = pa.Table.from_batches(waiting)
            waiting = []
            for lang in table["lang"].unique().to_pylist():
                texts, n = count_chunks(table.filter(pc.equal(table["lang"], lang)), lang, size, longest, bits)
                found = pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()), "text": texts, "n": n})
                yield found.filter(pc.greater(found["n"], 0))


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """Bits that are set for the checksums of all ``phrases`` and few others."""
    code = F.crc32(F.concat(F.encode(F.concat("lang", F.lit(" ")), "utf-8"), "text")) % (64 * FILTER_WORDS)
    slots = phrases.select(code.alias("code")).groupBy(F.shiftright("code", 6).alias("slot")).agg(
        F.expr("bit_or(shiftleft(1L, cast(code & 63 as int)))").alias("bits")
    ).toPandas()
    bits = np.zeros(FILTER_WORDS, "<i8")
    bits[slots.slot] = slots.bits
    return bits


def phrase_counts(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(``lang``, ``text``, ``size``, ``n``) of all phrases of up to ``longest`` words that occur
    ``least`` times or more, and the number of words in each ``lang``."""
    parsed = saved(distinct_chunks(docs, longest), "phrase-chunks")
    levels, frequent = [], None
    for size in range(1, longest + 1):
        count = partial(count_batches, size=size, longest=longest, frequent=frequent)
        phrases = parsed.mapInArrow(count, "lang string, text binary, n long").groupBy("lang", "text").agg(F.sum("n").alias("n"))
        if size == 1:
            words = phrases = saved(phrases, "words")
        phrases = phrases.filter(F.col("n") >= least).withColumn("size", F.lit(size))
        phrases = saved(phrases, "frequent-phrases")
        levels.append(phrases)
        if size < longest:
            frequent = phrase_filter(phrases)
    together = levels[0]
    for level in levels[1:]:
        together = together.unionByName(level)
    return together, words.groupBy("lang").agg(F.sum("n").alias("n"))


def least_bound_cuts(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with the counts ``l`` and ``r`` of its two parts.

    Of all cuts the one with the lowest score holds, a million times the squared count over the
    product of the parts' counts, rounded down; of equal ones the first.
    """
    words = F.split(F.col("text").cast("string"), " ")
    cuts = counts.filter("size > 1").withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "text", "size", F.col("n").alias("a"), "k",
        F.encode(F.array_join(F.slice(words, F.lit(1), F.col("k")), " "), "utf-8").alias("first"),
        F.encode(F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " "), "utf-8").alias("rest"),
    )
    first = counts.select("lang", F.col("text").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("text").alias("rest"), F.col("n").alias("r"))
    # Whole numbers of up to 38 digits, as the products outgrow 64 bits.
    score = F.expr("1000000 * cast(a as decimal(16)) * cast(a as decimal(16)) div (cast(l as decimal(16)) * cast(r as decimal(16)))")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score)
    return scored.groupBy("lang", "text", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "text", "size", "a", "cut.l", "cut.r", "cut.score")


def longer_phrases(counts: DataFrame) -> DataFrame:
    """For each phrase inside longer ones the largest count ``within`` of these."""
    parts = F.expr("""flatten(transform(sequence(2, size - 1), m -> transform(
        sequence(1, size - m + 1), i -> encode(array_join(slice(split(cast(text as string), ' '), i, m), ' '), 'utf-8'))))""")
    longer = counts.filter("size > 2").select("lang", "n", F.explode(parts).alias("text"))
    return longer.groupBy("lang", "text").agg(F.max("n").alias("within"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each ``lang`` by how much they belong together.

    Phrases with fewer than ``least`` places are left out, as are those that a longer phrase
    covers in ``covered`` percent of their places or more.
    """
    counts, totals = phrase_counts(docs, longest, least)
    phrases = least_bound_cuts(counts).join(longer_phrases(counts), ["lang", "text"], "left").filter(
        F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").cast("string").alias("phrase"), "a", "l", "r", "n", "score")
