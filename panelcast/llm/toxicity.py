"""Toxicity scores from class-conditional Kneser-Ney language models.

Words and pairs of neighbours are counted for toxic and for ordinary texts.  A word counts by
how many different words precede it, a pair by how many texts have it.  Each class takes a
discount from its counts and gives what that frees to the counts that both classes share, so
rare expressions speak for neither side.  What an expression says is the difference of its
log-likelihoods in the two classes; a pair corrects what its second word says.

A text is judged by two means over all its words, which a logistic curve turns into a score:
the plain one, which is the difference of the length-normalised log-likelihoods, and a power
mean of the same differences, in which a few strong words still count in a long text.

Expressions are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import LOWER, NOT_ALPHANUMERIC, UPPER, join_small, saved, text_key, whole_text

#: Taken from each count.  At 1, what a class has met once is left to the shared counts.
DISCOUNT = 1.0
#: An expression is left out if its evidence times its count, as it were in classes of equal
#: size, is less than this: such expressions are many and change no score that matters.
NEWS = 25.0
POWER = 2.0
#: Most expressions that every worker gets; the others are found by a shuffle.
COMMON = 250_000
#: Bits of the filter that tells which words are worth that shuffle.
FILTER_BITS = 1 << 25
#: Bytes of texts whose words a worker holds at once; a longer text is held alone.
HELD_BYTES = 2_000_000

PLAIN = bytes.maketrans((UPPER + NOT_ALPHANUMERIC).encode(), (LOWER + " " * len(NOT_ALPHANUMERIC)).encode())
#: Sets the keys of pairs apart from those of words.
PAIR = 0x1E3779B97F4A7C15


class Words(NamedTuple):
    """The words of many texts in a row: the text, the word and half the hash of the one before."""

    text: np.ndarray
    word: np.ndarray
    before: np.ndarray


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``HELD_BYTES``."""
    for batch in batches:
        held = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype("i8")) // HELD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(held)) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def hashed_words(texts: pa.Array) -> Words:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    _, places, data = texts.buffers()
    places = np.frombuffer(places, "i4")[texts.offset:texts.offset + len(texts) + 1]
    plain = data[places[0]:places[-1]].to_pybytes().translate(PLAIN) if data else b""
    buffers = [None, pa.py_buffer(places - places[0]), pa.py_buffer(plain)]
    lists = pc.split_pattern(pa.Array.from_buffers(pa.binary(), len(texts), buffers), b" ")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten().dictionary_encode()
    ids, known = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False)
    real = np.array([len(word) > 0 for word in known], bool)[ids]
    text, word = text[real], pd.util.hash_array(known, categorize=False)[ids[real]]
    before = np.roll(word >> np.uint64(32), 1)
    before[np.flatnonzero(np.diff(text, prepend=-1))] = 0
    return Words(text, word.view("i8"), before.view("i8"))


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many toxic ones, each pair stands."""
    for batch in small_parts(batches):
        found = pd.DataFrame(hashed_words(batch["text"])._asdict()).drop_duplicates()
        toxic = batch["toxic"].to_numpy().astype("i8")
        counts = found.assign(toxic=toxic[found["text"]]).groupby(["before", "word"], sort=False)["toxic"].agg(["size", "sum"])
        yield pa.RecordBatch.from_pandas(counts.reset_index().set_axis(["before", "word", "n", "toxic"], axis=1), preserve_index=False)


def expression_counts(labelled: DataFrame) -> DataFrame:
    """(``key``, ``word``, ``toxic``, ``ordinary``, ``either``, ...) of words and of pairs.

    The counts of a word, whose ``word`` is null, are of the different words before it; those
    of a pair are of texts.  Words also have the sums over their pairs, ``toxic_pairs`` and
    ``ordinary_pairs``.  Pairs met once are left out.
    """
    texts = labelled.select(whole_text().cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    pairs = texts.mapInArrow(count_batches, "before long, word long, n long, toxic long").groupBy("before", "word").agg(
        F.sum("toxic").alias("toxic"), (F.sum("n") - F.sum("toxic")).alias("ordinary"))
    # Both orders come from one pass over the pairs.
    both = pairs.selectExpr(f"""inline(array(
        struct(word as key, cast(null as long) as word, cast(toxic > 0 as long) as toxic, cast(ordinary > 0 as long) as ordinary,
               1L as either, toxic as toxic_pairs, ordinary as ordinary_pairs),
        struct(word ^ {PAIR}L ^ shiftleft(before, 32) as key, word, toxic, ordinary, toxic + ordinary as either, 0L as toxic_pairs, 0L as ordinary_pairs)))""")
    sums = [F.sum(c).alias(c) for c in ("toxic", "ordinary", "either", "toxic_pairs", "ordinary_pairs")]
    return both.where("word is null or either > 1").groupBy("key", "word").agg(*sums)


def evidence(totals: dict[str, float], kinds: dict[str, float]) -> Column:
    """How much likelier an expression is in toxic texts, as a logarithm; 0 if never met.

    ``totals`` has the sums of the counts by class, ``kinds`` how many expressions each has.
    """

    def likelihood(side: str) -> tuple[Column, float]:
        freed = DISCOUNT * kinds[side] / totals[side]
        own = F.greatest(F.col(side) - DISCOUNT, F.lit(0.0)) / totals[side]
        return own + freed * F.col("either") / totals["either"], freed

    (toxic, unseen), (ordinary, unseen_ordinary) = likelihood("toxic"), likelihood("ordinary")
    return F.log(toxic / ordinary) - float(np.log(unseen / unseen_ordinary))


def train_models(labelled: DataFrame) -> DataFrame | None:
    """(``key``, ``n``, ``plain``, ``strong``): what each expression adds to the two sums of a text.

    ``labelled`` (text, toxic) is counted whole.  None if a class has no words.
    """
    counts = saved(expression_counts(labelled), "expression-counts")
    words, pairs = counts.where("word is null").drop("word"), counts.where("word is not null")
    sums = words.agg(
        *[F.sum(c).alias(c) for c in ("toxic", "ordinary", "either", "toxic_pairs", "ordinary_pairs")],
        F.count_if(F.col("toxic") > 0).alias("toxic_words"), F.count_if(F.col("ordinary") > 0).alias("ordinary_words"),
    ).first()
    if not sums["toxic"] or not sums["ordinary"]:
        return None
    of_words = evidence(sums.asDict(), {"toxic": sums["toxic_words"], "ordinary": sums["ordinary_words"]})
    in_pairs = {"toxic": sums["toxic_pairs"], "ordinary": sums["ordinary_pairs"]}
    of_pairs = evidence({**in_pairs, "either": sum(in_pairs.values())}, sums.asDict())
    strength = lambda value: F.exp(POWER * value)

    def telling(counts: DataFrame, value: Column, totals: dict[str, float]) -> DataFrame:
        balanced = sum(F.col(side) / totals[side] for side in in_pairs) * (totals["toxic"] + totals["ordinary"])
        return counts.withColumns({"plain": value, "n": F.col("either")}).where(F.abs("plain") * balanced >= NEWS)

    said = telling(words, of_words, sums.asDict()).select("key", "n", "plain")
    news = telling(pairs, of_pairs, in_pairs).select("key", "word", "n", "plain")
    second = said.select(F.col("key").alias("word"), F.col("plain").alias("said"))
    corrected = news.join(second, "word", "left").withColumn("said", F.coalesce("said", F.lit(0.0)))
    return saved(said.withColumn("strong", strength(F.col("plain")) - 1).unionByName(corrected.select(
        "key", "n", "plain", (strength(F.col("said") + F.col("plain")) - strength(F.col("said"))).alias("strong"),
    )), "expressions")


def sum_batches(
    batches: Iterator[pa.RecordBatch], keys: np.ndarray, values: np.ndarray, others: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sums of each text over the expressions in ``keys``, then those that ``others`` may hold."""
    for batch in small_parts(batches):
        found = hashed_words(batch["text"])
        size, sums = len(batch), np.zeros((2, len(batch)))
        rest = []
        for expressions in (found.word, found.word ^ PAIR ^ (found.before << 32)):
            at = np.minimum(np.searchsorted(keys, expressions), len(keys) - 1)
            known = keys[at] == expressions
            for total, value in zip(sums, values):
                total += np.bincount(found.text[known], value[at[known]], size)
            if len(others):
                bit = (expressions ^ expressions >> 32) & (FILTER_BITS - 1)
                asked = ~known & (others[bit >> 3] >> (bit & 7) & 1 > 0)
                rest.append(pd.DataFrame({"text": found.text[asked], "expression": expressions[asked]}))
        yield pa.record_batch({
            "key": batch["key"], "words": np.bincount(found.text, minlength=size).astype("i8"),
            "plain": sums[0], "strong": sums[1], "expression": pa.nulls(size, pa.int64()),
        })
        if rest:
            asked = pd.concat(rest).groupby(["text", "expression"]).size()
            none = np.zeros(len(asked))
            yield pa.record_batch({
                "key": batch["key"].take(pa.array(asked.index.get_level_values("text"))), "words": asked.to_numpy().astype("i8"),
                "plain": none, "strong": none, "expression": asked.index.get_level_values("expression").to_numpy(),
            })


def common_and_others(model: DataFrame) -> tuple[pd.DataFrame, DataFrame | None, np.ndarray]:
    """The most frequent expressions by key, the others, and a filter that passes these."""
    size = F.floor(F.log2("n"))
    least, total = None, 0
    for power, count in sorted(model.groupBy(size).count().collect(), reverse=True):
        total += count
        if total > COMMON:
            break
        least = power
    often = model.where(size >= least) if least is not None else model.limit(0)
    common = often.select("key", F.col("plain").cast("float"), F.col("strong").cast("float")).toPandas().sort_values("key")
    if total <= COMMON:
        return common, None, np.zeros(0, "u1")
    others = model.where(size < least) if least is not None else model
    # Both halves of a key count, as pairs share one half with their second word.
    slots = others.select(F.expr(f"(key ^ shiftright(key, 32)) & {FILTER_BITS - 1}L").alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("slot")
    ).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[slots["slot"]] = slots["bits"]
    return common, others, bits.view("u1")


def measured(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(key, evidence) for every distinct text of ``docs``; the evidence is a vector."""
    common, others, bits = common_and_others(model)
    # A key that no expression has keeps the table from being empty.
    keys = np.append(common["key"].to_numpy("i8"), np.iinfo("i8").max)
    values = np.stack([np.append(common[c].to_numpy("f4"), np.float32(0)) for c in ("plain", "strong")])
    read = docs.select(text_key(whole_text()).alias("key"), whole_text().cast("binary").alias("text"))
    sums = read.mapInArrow(
        partial(sum_batches, keys=keys, values=values, others=bits),
        "key binary, words long, plain double, strong double, expression long",
    )
    if others is not None:
        sums = saved(sums, "text-sums")
        rest = sums.where("expression is not null").select("key", "words", "expression").join(
            others.withColumnRenamed("key", "expression"), "expression")
        sums = sums.where("expression is null").drop("expression").unionByName(rest.select(
            "key", F.lit(0).cast("long").alias("words"),
            (F.col("words") * F.col("plain")).alias("plain"), (F.col("words") * F.col("strong")).alias("strong")))
    # Copies of a text add up under its key, their words too.
    words = F.greatest(F.sum("words"), F.lit(1))
    means = sums.groupBy("key").agg(
        (F.sum("plain") / words).alias("plain"),
        F.log1p(F.greatest(F.sum("strong") / words, F.lit(-0.999))).alias("strong"),
    )
    return VectorAssembler(inputCols=["plain", "strong"], outputCol="evidence").transform(means).select("key", "evidence")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, score) per row of ``docs``: the probability that a reader finds it toxic.

    Learns from the rows of ``labels`` (doc_id, toxic) where ``learned``, a condition on
    ``doc_id``, holds.  Four fifths of them, by hash, teach the counts, the rest the curve.
    An id with several labels is toxic if one says so; null labels don't count.  Null and
    empty texts have no evidence for either side.  Without words of both classes every
    score is 0.
    """
    key = text_key(whole_text()).alias("key")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    truth = labels.where(learned & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = F.pmod(F.xxhash64("doc_id"), F.lit(5)) > 0
    keyed = texts.select("doc_id", key)
    checked = saved(join_small(keyed, truth.where(~counts), ["doc_id"], "inner").select("key", "toxic"), "checked")
    nothing = texts.select("doc_id", F.lit(0.0).alias("score"))
    if checked.select("toxic").distinct().count() < 2:
        return nothing
    model = train_models(join_small(texts, truth.where(counts), ["doc_id"], "inner"))
    if model is None:
        return nothing
    found = saved(measured(texts, model), "evidence")
    curve = LogisticRegression(featuresCol="evidence", labelCol="toxic", regParam=0.001).fit(checked.join(found, "key"))
    curve = curve.setProbabilityCol("chances").setRawPredictionCol("").setPredictionCol("")
    scores = curve.transform(found).select("key", vector_to_array("chances")[1].alias("score"))
    return join_small(keyed, scores, ["key"], "inner").select("doc_id", "score")


def toxicity_report(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.7
) -> DataFrame:
    """Scores and verdicts; a third of the ids, by checksum, is held out of learning."""
    held_out = lambda column: F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return score_toxicity(docs, labels, ~held_out("doc_id"), doc_id, text).select(
        F.col("doc_id").alias(doc_id), held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )
