"""Languages, spelling variants and phrases against plain versions on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from panelcast.llm import language, phrases, spelling
from tests.llm.rows import ascii_lower, frame

SYLLABLES = {"en": "the ing ow th and er", "fi": "kka ää yö tta ssi nen", "el": "ος και ία της ων η"}


def text_in(lang: str, seed: int, words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def labelled(spark):
    """Made-up texts in three invented languages, with odd rows after them."""
    rows = [(i, text_in(lang, i), lang) for i in range(90) for lang in [list(SYLLABLES)[i % 3]]]
    odd = [(90, None, "en"), (91, "", "fi"), (92, "12 + 7 = !", "el"), (93, text_in("fi", 5), None), (None, text_in("el", 6), "el")]
    return spark.createDataFrame(rows + odd + rows[:2], "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(spark):
    got = language.language_report(labelled(spark).withColumn("lang_pred", language.F.lit("mine"))).collect()
    assert len(got) == 97
    truth = {i: list(SYLLABLES)[i % 3] for i in range(90)} | {93: "fi", None: "el", 90: "und", 91: "und", 92: "und"}
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in got)
    assert {r.held_out for r in got} == {True, False}


def test_languages_of_long_texts_are_counted_in_blocks(monkeypatch):
    text = text_in("fi", 1, 500)
    whole = language.Sequences()(text)
    monkeypatch.setattr(language, "BLOCK", 37)
    parts = language.Sequences()(text)
    assert all((a == b).all() for a, b in zip(whole, parts))


def test_no_language_learned(spark):
    empty = labelled(spark).filter("false")
    assert language.language_report(empty).count() == 0
    profiles = language.language_profiles(empty)
    got = language.identify_languages(labelled(spark), profiles, "doc_id")
    assert {(r.lang_pred, r.score) for r in got.collect()} == {("und", 0.0)}


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [4000, 12])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(3)
    counts: dict[str, int] = {}
    for _ in range(60):
        word = "".join(rng.choices("abcßé", k=rng.randint(1, 6)))
        for _ in range(6):  # the word with up to three letters changed, swapped or left out
            counts[word] = 10 ** rng.randint(0, 4)
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é", word[::-1][:1]]) + word[at + 1:] or "b"
    near = defaultdict(list)
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w))
        if counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    rows = [*counts.items(), (None, 5), ("", 9)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(5)).collect()
    assert len(got) == len(expected)
    assert set(map(tuple, got)) == expected


def test_words_of_odd_documents(spark):
    docs = frame(spark, [(1, "Wörter wörter×2 ÀB", "s"), (2, None, "s"), (None, "", None), (3, "1 2", "s")])
    words = [r.word for r in spelling.document_words(docs.withColumn("word", spelling.F.lit(1))).collect()]
    assert words == ["wörter", "wörter×", "Àb"]
    counts = spelling.count_words(spelling.document_words(docs), 2, 1)
    assert {tuple(r) for r in counts.collect()} == {("wörter", 1), ("wörter×", 1), ("Àb", 1)}
    assert spelling.spelling_variants(counts.filter("false")).count() == 0


def plain_collocations(rows, longest, least, covered, top):
    places, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", ascii_lower(text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                places.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in places.items() if n >= least}
    found = defaultdict(list)
    for (lang, *words), a in frequent.items():
        size = len(words)
        inside = [n for p, n in frequent.items() if p[0] == lang and len(p) - 1 > size > 1 and any(
            list(p[i:i + size]) == words for i in range(1, len(p) - size + 1))]
        if size < 2 or any(100 * n >= covered * a for n in inside):
            continue
        cuts = [(places[(lang, *words[:k])], places[(lang, *words[k:])]) for k in range(1, size)]
        score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, all_found in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(all_found)[:top], 1)
    }


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_match_plain_counts(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "LONGEST_CHUNK", 5)
    rng = random.Random(longest)
    rows = [(i, " ".join(rng.choices(["new", "York", "york", "é", "the city.", "of,", "big\ta", "\n", "!?"], k=40)), "en") for i in range(12)]
    rows += [rows[3]] * 5 + [(20, None, "en"), (21, "", None), (22, "a b a b a b c " * 9, None), (None, "x" * 5000 + " new york", "fi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as n", "2 as size")
    got = phrases.collocations(docs, longest, 3, 50, 12).collect()
    expected = plain_collocations(rows, longest, 3, 50, 12)
    assert len(got) == len(expected) > 10
    assert set(map(tuple, got)) == expected


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
