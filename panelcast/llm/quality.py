"""Quality rules that judge a document by its lines.

Each line is tested for punctuation noise, navigation and boilerplate.  Failing lines
are removed first; a document is then rejected if it lost too many of its words, is too
short, or repeats its own phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import blank_separated, let, whole_text

SYMBOLS = "#*$%&|<>"
WORD = r"[^\x20\x09-\x0D]"
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy",
    "terms of service", "terms of use", "enable javascript", "subscribe to our newsletter",
    "click here to", "sign up for our", "share on facebook", "skip to content",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line tests and of the document tests that follow them.

    most_punctuation: share of a line's non-blank characters that are neither letters,
    digits nor marks.  most_separators: share of its words that are menu separators.
    boilerplate_words: longest line that a boilerplate phrase condemns.  most_lost: share
    of words that removed lines may hold.  least_words and most_repeated: shortest
    document, and largest share of words in repeated three-word phrases.
    """

    most_punctuation: float = 0.15
    most_separators: float = 0.25
    boilerplate_words: int = 25
    most_lost: float = 0.4
    least_words: int = 50
    most_repeated: float = 0.5


def line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line is prose; a line without words passes, as it costs nothing."""

    def judged(words: Column) -> Column:
        characters = F.char_length(F.array_join(words, ""))
        plain = F.char_length(F.regexp_replace(line, r"[^\p{L}\p{N}\p{M}]+", ""))
        separators = F.size(F.filter(words, lambda w: w.isin("|", "»", "›", "•", "·", ">", "/")))
        phrase = F.lower(line).rlike("|".join(BOILERPLATE))
        return ~(
            (characters - plain > characters * rules.most_punctuation)
            | (separators > F.size(words) * rules.most_separators)
            | (phrase & (F.size(words) <= rules.boilerplate_words))
        )

    return let(blank_separated(line), judged)


def repeated_phrase_words(words: Column) -> Column:
    """Words that lie in a three-word phrase which occurs at least twice in ``words``."""
    zero = F.lit(0)

    def phrases(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, zero)),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
        )

    def covered(sorted_places: Column) -> Column:
        twice = F.filter(sorted_places, lambda p, i: (
            p["phrase"].eqNullSafe(F.get(sorted_places, i - 1)["phrase"])
            | p["phrase"].eqNullSafe(F.get(sorted_places, i + 1)["phrase"])
        ))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda p: p["at"])),
            F.struct(zero.alias("words"), zero.alias("end")),
            lambda s, at: F.struct(
                (s["words"] + at + 3 - F.greatest(s["end"], at)).alias("words"),
                (at + 3).alias("end"),
            ),
            lambda s: s["words"],
        )

    def counted(found: Column) -> Column:
        places = F.transform(found, lambda h, i: F.struct(h.alias("phrase"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), zero).otherwise(
            let(F.sort_array(places), covered)
        )

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(phrases(h), counted))


def judge_quality(
    docs: DataFrame, rules: LineRules = LineRules(), text: str = "text"
) -> DataFrame:
    """All rows of ``docs`` with their counts, ``cleaned`` text and verdicts.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_words,
    cleaned, base_failed and kept, replacing columns of those names.  A null text counts
    as empty and is rejected for its length.  Phrases are compared by 64-bit hashes.
    """
    content = whole_text(text)
    lines = F.split(content, "\n", -1)
    worded = F.filter(lines, lambda line: line.rlike(WORD))
    counted = docs.withColumns({
        "__words": blank_separated(content),
        "n_symbols": F.char_length(
            F.regexp_replace(content, f"[^{SYMBOLS}]+", "")
        ).cast("long"),
        "n_dup_lines": let(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long"),
        "cleaned": F.array_join(F.filter(lines, lambda line: line_passes(line, rules)), "\n"),
    })
    counted = counted.select(
        *[c for c in counted.columns if c != "__words"],
        let(F.col("__words"), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_phrase_words(w).cast("long").alias("n_repeat_words"),
        )).alias("__counts"),
    )
    counted = counted.withColumns({
        **{c: F.col("__counts")[c] for c in ("n_words", "word_chars", "n_repeat_words")},
        "lost_words": F.col("__counts")["n_words"] - F.size(blank_separated(F.col("cleaned"))),
    }).drop("__counts")
    failed = (F.col("n_words") < rules.least_words) | (
        F.col("n_repeat_words") > F.col("n_words") * rules.most_repeated
    )
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("lost_words") <= F.col("n_words") * rules.most_lost)
    )


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdicts per row, without the texts."""
    return judge_quality(docs.select(doc_id, text), text=text).select(
        doc_id, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_words",
    )
