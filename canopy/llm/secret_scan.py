"""Credentials in texts, found by regular expressions over an inverted index of trigrams.

Each rule's expression says which trigrams a match must hold: one of several sets, all of a
set. The index lists, for each of these trigrams, the texts that have it. Intersecting the
lists gives a rule's candidates, and only these are searched with its expression. A rule
whose matches need hold no trigram searches all texts. The index holds A-Z in lower
case, so it serves rules that heed case and rules that don't. All of it is DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.spelling import lower_latin
from canopy.llm.storage import stored


class Rule(NamedTuple):
    """Matches of ``pattern`` count if its group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + TOKEN_RULES

MOST = 64  # alternatives told apart in an expression; beyond, what follows counts as unknown
UNKNOWN = {("", "")}


def _joined(left: set[tuple], right: set[tuple]) -> set[tuple]:
    out = {a[:-1] + (a[-1] + b[0],) + b[1:] for a in left for b in right}
    return out if len(out) <= MOST else {a + ("",) for a in left}


def _letters(members: list) -> set[tuple]:
    """The characters of a class, if they are few."""
    found = set()
    for kind, value in members:
        low, high = value if str(kind) == "RANGE" else (value, value)
        if str(kind) not in ("LITERAL", "RANGE") or high - low > 8:
            return UNKNOWN
        found |= {(_lower(c),) for c in range(low, high + 1)}
    return found if len(found) <= 8 else UNKNOWN


def _lower(code: int) -> str:
    return chr(code + 32 if 65 <= code <= 90 else code)


def fragments(parsed: Iterable) -> set[tuple]:
    """What matches of a parsed expression hold: for each alternative, its literal texts in order.

    Unknown text may stand between the members of a tuple.
    """
    found = {("",)}
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            step = {(_lower(value),)}
        elif kind == "IN":
            step = _letters(value)
        elif kind == "BRANCH":
            step = set().union(*(fragments(branch) for branch in value[1]))
        elif kind in ("SUBPATTERN", "ATOMIC_GROUP"):
            step = fragments(value[-1] if kind == "SUBPATTERN" else value)
        elif kind.endswith("_REPEAT"):
            low, high, once = value[0], value[1], fragments(value[2])
            step = {("",)}
            for _ in range(min(low, 3)):
                step = _joined(step, once)
            if (low, high) == (0, 1):
                step = step | once
            elif low != high or low > 3:
                step = _joined(step, UNKNOWN)
        elif kind in ("AT", "ASSERT", "ASSERT_NOT"):
            continue
        else:
            step = UNKNOWN
        found = _joined(found, step)
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of trigrams of which every match holds one whole, in lower case; None if it needs none."""
    sets = {
        frozenset(text[i:i + 3] for text in texts for i in range(len(text) - 2))
        for texts in fragments(regex_parser.parse(pattern))
    }
    if frozenset() in sets:
        return None
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def text_key(text: Column) -> Column:
    """Equal texts share a key. Should others ever do, the index only finds more candidates."""
    return F.xxhash64(text)


def postings(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """(trigram, text_key): in which texts (``text``) each of the given trigrams stands."""
    keyed = texts.select(lower_latin(F.col("text")).alias("lower"), text_key(F.col("text")).alias("text_key"))
    held = F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]).cast("array<string>")
    return keyed.select(F.explode(F.array_compact(held)).alias("trigram"), "text_key")


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(text_key, rules): the numbers of the rules whose trigrams a text holds, if any."""
    terms = []
    for number, rule in enumerate(rules):
        for choice, trigrams in enumerate(trigram_query(rule.pattern) or []):
            asked = sorted(trigrams)[:62]  # one bit each; any of them leave the candidates whole
            terms += [(number, choice, t, 1 << k, (1 << len(asked)) - 1) for k, t in enumerate(asked)]
    # As many rows as the rules have trigrams, however many texts there are.
    query = texts.sparkSession.createDataFrame(
        terms, "rule int, choice int, trigram string, bit long, all long"
    )
    lists = postings(texts, sorted({t[2] for t in terms}))
    shared = (
        lists.join(F.broadcast(query), "trigram").groupBy("text_key", "rule", "choice")
        .agg(F.bit_or("bit").alias("held"), F.first("all").alias("all")).where("held = all")
    )
    return shared.groupBy("text_key").agg(F.collect_set("rule").alias("rules"))


def matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans (start, rule, end) of a rule's matches from left to right, in code points.

    Splitting at the matches gives the texts between them, whose lengths add up to places.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        long_enough = F.length(part["value"]) >= rule.least
        spans = F.when(long_enough, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def secret_spans(docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, and ``secrets``: (kind, start, end) of each match.

    Places are in code points, the end excluded; matches are sorted by start, then in the
    order of ``rules``. Matches of one rule don't overlap, those of several may. A null text
    counts as empty; repeated rows are searched each. An empty table gives no rows.
    """
    texts = docs.select(F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(candidates(texts, rules))
    joined = texts.withColumn("text_key", text_key(F.col("text"))).join(found, "text_key", "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    spans = []
    for number, rule in enumerate(rules):
        every = matches(F.col("text"), rule, number)
        if trigram_query(rule.pattern) is None:
            spans.append(every)
        else:
            spans.append(F.when(F.array_contains("rules", number), every).otherwise(none))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return joined.select("kept.*", F.transform(
        F.array_sort(F.concat(*spans)),
        lambda s: F.struct(kinds[s["rule"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    ).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
