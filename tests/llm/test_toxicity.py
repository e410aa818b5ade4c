"""Toxicity models against plain versions of their counts and sums."""

import math
import re
from collections import Counter

import pytest

from panelcast.llm import toxicity
from panelcast.llm.columns import text_key, whole_text
from tests.llm.rows import ascii_lower, frame, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(ascii_lower(text or ""))


def pairs_of(text):
    words = words_of(text)
    return list(zip([None, *words], words))


def plain_evidence(counts):
    """Log-likelihood ratios of (toxic, ordinary, either) counts, discount 1, shared backoff."""
    totals = [sum(c[side] for c in counts.values()) for side in range(3)]
    freed = [sum(c[side] > 0 for c in counts.values()) / totals[side] for side in range(2)]

    def ratio(c):
        toxic, ordinary = (
            max(c[side] - 1, 0) / totals[side] + freed[side] * c[2] / totals[2] for side in range(2)
        )
        return math.log(toxic / ordinary) - math.log(freed[0] / freed[1])

    def news(c):
        balanced = sum(c[side] / totals[side] for side in range(2)) * (totals[0] + totals[1])
        return ratio(c) if abs(ratio(c)) * balanced >= toxicity.NEWS else 0.0

    return {x: news(c) for x, c in counts.items()}


def plain_sums(learned, texts):
    """The two means of each text, word by word."""
    found = [Counter(), Counter()]
    for text, toxic in learned:
        found[1 - toxic].update(set(pairs_of(text)))
    either = set(found[0]) | set(found[1])
    pairs = plain_evidence({p: (found[0][p], found[1][p], found[0][p] + found[1][p]) for p in either})
    before = [Counter(w for _, w in side) for side in (*found, either)]
    words = plain_evidence({w: tuple(side[w] for side in before) for w in before[2]})
    for text in texts:
        said = [words.get(w, 0.0) for _, w in pairs_of(text)]
        all_said = [s + pairs.get(p, 0.0) for s, p in zip(said, pairs_of(text))]
        size = max(len(said), 1)
        yield sum(all_said) / size, math.log1p(max(sum(math.exp(2 * e) - 1 for e in all_said) / size, -0.999))


@pytest.mark.parametrize("common", [0, 40, 1_000_000])
def test_evidence_equals_a_plain_version(spark, monkeypatch, common):
    # Made-up prose from few words, some of them more frequent in the rows marked toxic.
    monkeypatch.setattr(toxicity, "COMMON", common)
    monkeypatch.setattr(toxicity, "HELD_BYTES", 1000)
    learned = []
    for i in range(80):
        words = [word[:2] for word in sentence(i, 40).split()]
        learned.append((" ".join(words + ["Grumblik, you snorvex!"] * (i % 4 == 0) + ["fine day"] * (i % 3 == 0)), int(i % 4 == 0)))
    learned += [(None, 1), ("", 0), (" . ", 0), ("été\x00été", 1), learned[0], learned[1]]
    labelled = spark.createDataFrame(learned, "text string, toxic int")
    texts = sorted({text or "" for text, _ in learned}) + ["never met before", "snorvex " * 3000]
    docs = frame(spark, [(i, text, "s") for i, text in enumerate(texts)] + [(0, texts[-1], "s")])
    got = toxicity.measured(docs, toxicity.train_models(labelled)).join(
        docs.where("source = 's'").select("text", text_key(whole_text()).alias("key")).distinct(), "key").collect()
    assert len(got) == len(texts)
    expected = dict(zip(texts, plain_sums(learned, texts)))
    for row in got:
        assert list(row.evidence) == pytest.approx(expected[row.text], rel=1e-4, abs=1e-5)


def test_one_class_says_nothing(spark):
    rows = [(i, sentence(i, 20), "s") for i in range(60)]
    labels = spark.createDataFrame([(i, 0) for i in range(60)], "doc_id bigint, toxic int")
    assert {row.score for row in toxicity.toxicity_report(frame(spark, rows), labels).collect()} == {0.0}
