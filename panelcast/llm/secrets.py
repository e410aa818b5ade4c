"""Secret scans over an inverted index of trigrams.

Each rule is a regular expression.  From its syntax follows a Boolean query over
trigrams that every match must contain.  Texts are indexed by the trigrams the rules
ask for, postings are intersected per query, and only the texts that remain are
searched with the expression.  A rule without mandatory trigrams searches all texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import join_small, let, sums_before, text_key, whole_text


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    The pattern uses syntax that Java and Python share and never matches an empty text.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASIC_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}", least=24),
)
EXTRA_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASIC_RULES + EXTRA_RULES

Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])
MOST_SPELLINGS = 64


def both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x, y in product(a, b))


def spelled(texts: set[str]) -> Query:
    """The query met by texts that contain any of ``texts``."""
    return frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts)


def trigram_query(pattern: str) -> Query:
    """Alternatives of trigrams, in lower case: every match has all those of one of them."""
    query, texts = _sequence(regex_syntax.parse(pattern))
    return _smallest(both(query, spelled(texts)) if texts is not None else query)


def _smallest(query: Query) -> Query:
    return frozenset(a for a in query if not any(b < a for b in query))


def _sequence(nodes) -> tuple[Query, set[str] | None]:
    """(query, all spellings), the latter only where the whole sequence has few of them."""
    query, run, whole = ANY, {""}, True
    for op, value in nodes:
        part, spellings = _node(str(op), value)
        query = both(query, part)
        if spellings is not None and len(run) * len(spellings) <= MOST_SPELLINGS:
            run = {a + b for a in run for b in spellings}
        else:
            query = both(query, spelled(run))
            run, whole = spellings or {""}, False
    return (query, run) if whole else (both(query, spelled(run)), None)


def _node(op: str, value) -> tuple[Query, set[str] | None]:
    if op == "LITERAL":
        return ANY, {chr(value).lower()}
    if op == "AT":
        return ANY, {""}
    if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return ANY, {chr(c).lower() for _, c in value}
    if op == "SUBPATTERN":
        return _sequence(value[-1])
    if op == "BRANCH":
        parts = [_sequence(nodes) for nodes in value[1]]
        if all(texts is not None for _, texts in parts):
            return ANY, set().union(*(texts for _, texts in parts))
        each = [both(q, spelled(t)) if t is not None else q for q, t in parts]
        return frozenset().union(*each), None
    if op in ("MAX_REPEAT", "MIN_REPEAT"):
        least, most, nodes = value
        query, texts = _sequence(nodes)
        if texts is not None and (least, most) == (0, 1):
            return ANY, texts | {""}
        if least:
            return (both(query, spelled(texts)) if texts is not None else query), None
    return ANY, None


SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Places of the rule's leftmost matches, in code points, the end exclusive."""

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
        sizes = F.zip_with(
            found, gaps,
            lambda m, g: F.struct(F.char_length(g).alias("gap"), F.char_length(m).alias("match")),
        )
        values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        return let(sizes, lambda s: let(
            sums_before(F.transform(s, lambda x: (x["gap"] + x["match"]).cast("long"))),
            lambda before: F.filter(
                F.zip_with(
                    F.zip_with(s, before, lambda x, b: F.struct(
                        (b + x["gap"]).alias("start"), (b + x["gap"] + x["match"]).alias("end"))),
                    values,
                    lambda p, v: F.when(F.char_length(v) >= rule.least, F.struct(
                        p["start"].alias("start"), F.lit(rank).alias("rank"),
                        p["end"].alias("end"), F.lit(rule.kind).alias("kind"))),
                ),
                lambda p: p.isNotNull(),
            ),
        ))

    none = F.array().cast(SPAN)
    return F.when(
        text.rlike(rule.pattern),
        let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), placed).cast(SPAN),
    ).otherwise(none)


def _terms(rules: Sequence[SecretRule]) -> list[tuple[int, int, str, int, int]]:
    """(rule, alternative, trigram, its bit, bits of the alternative)."""
    rows = []
    for r, rule in enumerate(rules):
        for a, trigrams in enumerate(sorted(map(sorted, trigram_query(rule.pattern)))):
            rows += [(r, a, t, 1 << i, (1 << len(trigrams)) - 1) for i, t in enumerate(trigrams[:62])]
    return [(r, a, t, bit, min(full, (1 << 62) - 1)) for r, a, t, bit, full in rows]


def scanned(rules: Sequence[SecretRule]) -> list[int]:
    """Positions of the rules that have no mandatory trigrams."""
    return [i for i, rule in enumerate(rules) if frozenset() in trigram_query(rule.pattern)]


def candidates(docs: DataFrame, rules: Sequence[SecretRule], text: str = "text") -> DataFrame:
    """``text_key`` of the texts that pass a rule's trigram query, with those ``rules``."""
    everywhere = scanned(rules)
    rows = [row for row in _terms(rules) if row[0] not in everywhere]
    schema = "rule int, alternative int, trigram string, bit bigint, wanted bigint"
    terms = docs.sparkSession.createDataFrame(rows, schema)
    trigrams = sorted({row[2] for row in rows})
    present = let(F.lower(whole_text(text)), lambda low: F.filter(
        F.array(*map(F.lit, trigrams)).cast("array<string>"), lambda t: F.contains(low, t)
    ))
    postings = docs.select(
        text_key(whole_text(text)).alias("text_key"), F.explode(present).alias("trigram")
    )
    # The terms depend on the rules alone: a few dozen rows.
    return (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy("text_key", "rule", "alternative", "wanted")
        .agg(F.bit_or("bit").alias("found"))
        .where(F.col("found") == F.col("wanted"))
        .groupBy("text_key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs`` plus ``secrets``: spans by start, then rule order.

    A null or empty text has none.  Repeated rows and null ids keep their rows.  Columns
    of ``docs`` named ``secrets`` are replaced.
    """
    docs = docs.drop("secrets")
    everywhere = scanned(rules)
    content = whole_text(text)
    indexed = [i for i in range(len(rules)) if i not in everywhere]
    empty = F.array().cast(SPAN)
    scan = F.concat(empty, *[rule_spans(content, rules[i], i) for i in everywhere])
    keyed = docs.withColumns({"__key": text_key(content), "__scan": scan})
    if not indexed:
        return keyed.withColumn("secrets", F.sort_array("__scan")).drop("__key", "__scan")
    texts = docs.select(text_key(content).alias("text_key"), content.alias("content"))
    verified = F.concat(empty, *[
        F.when(F.array_contains("rules", i), rule_spans(F.col("content"), rules[i], i)).otherwise(empty)
        for i in indexed
    ])
    found = (
        join_small(texts, candidates(docs, rules, text), ["text_key"], "inner")
        .select(F.col("text_key").alias("__key"), verified.alias("__found"))
        .where(F.size("__found") > 0)
        .groupBy("__key")
        .agg(F.first("__found").alias("__found"))
    )
    spans = F.sort_array(F.concat("__scan", F.coalesce("__found", empty)))
    return (
        join_small(keyed, found, ["__key"])
        .withColumn("secrets", spans)
        .drop("__key", "__scan", "__found")
    )


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace the spans in ``secrets`` by ``mark``; overlapping spans become one mark.

    Texts without secrets, null ones too, stay as they are.
    """
    start = F.struct(
        F.lit("").alias("done"), F.col(text).alias("rest"), F.lit(0).cast("long").alias("at")
    )

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        skip = F.greatest(span["end"] - state["at"], F.lit(0)).cast("int")
        kept = F.substring(
            state["rest"], F.lit(1), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int")
        )
        return F.struct(
            F.when(fresh, F.concat(state["done"], kept, F.lit(mark))).otherwise(state["done"]).alias("done"),
            F.substring(state["rest"], skip + 1, F.lit(2**31 - 1)).alias("rest"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    clean = F.aggregate("secrets", start, cut, lambda s: F.concat(s["done"], s["rest"]))
    return docs.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts of the three basic kinds, a digest of their places, and all places."""
    basic = [rule.kind for rule in BASIC_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(basic))
    return find_secrets(docs.select(doc_id, text), RULES, text).select(
        doc_id,
        *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )
