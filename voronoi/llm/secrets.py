"""Secret scans with a trigram inverted index.

Each rule's regular expression is turned into a Boolean trigram query: a text
can match only if it holds all trigrams of at least one of the query's clauses.
An index of postings (trigram, document) answers these queries, and only the
documents found are checked with the expression itself. A rule without mandatory
trigrams checks every text.

Everything on the data path is a DataFrame operation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voronoi.llm.storage import stored

# More alternatives than this are not spelled out: that part then asks for no trigram.
_MOST_ALTERNATIVES = 64
_GAP = "\0"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Patterns use the syntax that Java and Python share. ``(?i)`` at the start
    makes ASCII letters match in either case.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, least=6)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", least=20)
HEX_STRING = Rule("hex", r"[0-9a-f]{24,}", least=24)
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_STRING)
# A key goes up to its END line. Without one it goes on for as long as there are key headers,
# long base64 words, padded ones, or lines that are one base64 word; quotes, comment signs and
# escaped line breaks may stand between them. The possessive repeats keep Java from recursing.
_KEY_TO_END = r"[^-]*+(?:-{1,4}+[^-]++)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
_KEY_LINES = (
    r"""(?:[\s\\"'>#*|,;]*+(?:(?:Proc-Type|DEK-Info|Comment):[^\r\n\\]*+|[A-Za-z0-9+/]{20,}+={0,2}+"""
    r"""|[A-Za-z0-9+/]++(?:={1,2}+|(?=[\x20\t"',;]*+(?:[\r\n\\]|$)))))*+""")
MORE_RULES = (
    Rule("private_key",
         rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?>{_KEY_TO_END}|{_KEY_LINES})"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Clauses of lower-case trigrams; a match holds all trigrams of at least one clause.

    An empty list means that the pattern has no mandatory trigrams.
    """
    clauses = set()
    for spelled in _spellings(re._parser.parse(pattern)):
        runs = spelled.lower().split(_GAP)
        clauses.add(frozenset(r[i:i + 3] for r in runs for i in range(len(r) - 2)))
    return [] if frozenset() in clauses else sorted(clauses, key=sorted)


def _spellings(tree) -> set[str]:
    """Texts that matches are made of, with a gap wherever many characters are possible."""
    texts = {""}
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            options = {chr(value)}
        elif name == "SUBPATTERN":
            options = _spellings(value[-1])
        elif name == "BRANCH":
            options = set().union(*(_spellings(branch) for branch in value[1]))
        elif name == "MAX_REPEAT" and value[1] == 1:
            options = {""} | _spellings(value[2])
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            options = {chr(c) for _, c in value}
        elif name == "AT":
            options = {""}
        else:
            options = {_GAP}
        if len(texts) * len(options) > _MOST_ALTERNATIVES:
            options = {_GAP}
        texts = {a + b for a, b in product(texts, options)}
    return texts


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the given trigrams, letter case ignored."""
    folded = documents.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[
        F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select(F.explode(held).alias("trigram"), "doc_id")


def candidate_rules(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents that may match, from the index alone: ``doc_id, kinds``."""
    clauses = [(r.kind, n, t, len(clause))
               for r in rules for n, clause in enumerate(trigram_query(r.pattern)) for t in clause]
    wanted = documents.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(c) for c, v in zip(("kind", "clause", "trigram", "of"), row,
                                                     strict=True)]) for row in clauses])))
    postings = trigram_postings(documents, sorted({c[2] for c in clauses}))
    # ``wanted`` has one row per trigram of the rules, whatever the size of the corpus.
    return postings.join(F.broadcast(wanted), "trigram") \
        .groupBy("doc_id", "kind", "clause", "of").agg(F.count_distinct("trigram").alias("found")) \
        .where("found = of").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


_SPANS_PER_LIST = 256
SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("rule", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("end", T.IntegerType())]))


def _spans(rule: Rule, number: int, text: Column) -> Column:
    """Spans of the rule's matches in code points, leftmost first, not overlapping."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    # The pieces between the matches tell where each match starts.
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("piece"), found.alias("match"),
                         tested.alias("tested"))
    none = F.array().cast(SPANS)

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["piece"])
        end = begin + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(number).alias("rule"),
                                F.lit(rule.kind).alias("kind"), end.alias("end")))
        keep = F.coalesce(F.length(step["tested"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def all_spans(steps: Column) -> Column:
        # A list is copied whenever it grows. Lists of a few hundred spans, put together at the
        # end, keep the time near the number of matches in texts that hold very many.
        def add_part(state: Column, first: Column) -> Column:
            return F.aggregate(
                F.slice(steps, first, _SPANS_PER_LIST),
                F.struct(state["at"].alias("at"), none.alias("spans")), add,
                lambda s: F.struct(s["at"].alias("at"),
                                   F.concat(state["lists"], F.array(s["spans"])).alias("lists")))

        start = F.struct(F.lit(0).alias("at"), F.array(none).alias("lists"))
        firsts = F.sequence(F.lit(1), F.size(steps), F.lit(_SPANS_PER_LIST))
        return F.aggregate(firsts, start, add_part, lambda s: F.flatten(s["lists"]))

    # Inside a lambda the steps have a name, so they are computed once.
    return F.when(F.regexp_like(text, pattern),
                  F.transform(F.array(steps), all_spans)[0]).otherwise(none)


def find_secrets(documents: DataFrame,
                 rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """All columns of ``documents`` and ``secrets``: spans by start, then by order of the rules.

    Spans are in code points, the end is exclusive. Each rule's matches are
    leftmost and do not overlap; spans of different rules may. A null text has no
    spans. Repeated rows and repeated or null ids are scanned row by row. A column
    named ``secrets`` is replaced.
    """
    candidates = stored(candidate_rules(documents, rules), "secret-candidates") \
        .select(F.col("doc_id").alias("candidate"), "kinds")
    text = F.coalesce(F.col("d.text"), F.lit(""))
    spans = []
    for n, rule in enumerate(rules):
        found = _spans(rule, n, text)
        if trigram_query(rule.pattern):
            found = F.when(F.array_contains("c.kinds", rule.kind), found)
        spans.append(F.coalesce(found, F.array().cast(SPANS)))
    # The stored candidates have a known size: Spark broadcasts them if they are few, and
    # otherwise joins both sides by id.
    joined = documents.alias("d").join(
        candidates.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.candidate")), "left")
    kept = [F.col(f"d.`{c}`") for c in documents.columns if c != "secrets"]
    return joined.select(*kept, F.array_sort(F.concat(*spans)).alias("secrets"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; overlapping spans share one."""
    found = find_secrets(documents)

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        piece = F.substring(state["near"], state["at"] - state["first"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["text"], piece, F.lit(mark)))
            .otherwise(state["text"]).alias("text"), state["first"].alias("first"),
            state["near"].alias("near"))

    # Finding a place in a text takes time in proportion to the place. So a few hundred spans at a
    # time are cut out of the stretch of text that holds them.
    def cut_part(state: Column, number: Column) -> Column:
        spans = F.slice("secrets", number, _SPANS_PER_LIST)
        stop = F.array_max(F.transform(spans, lambda s: s["end"]))
        near = F.substring(F.col("text"), state["at"] + 1, stop - state["at"])
        return F.aggregate(
            spans, F.struct(state["at"].alias("at"), F.lit("").alias("text"),
                            state["at"].alias("first"), near.alias("near")), cut,
            lambda s: F.struct(s["at"].alias("at"),
                               F.concat(state["parts"], F.array(s["text"])).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array(F.lit("")).alias("parts"))
    numbers = F.sequence(F.lit(1), F.size("secrets"), F.lit(_SPANS_PER_LIST))
    clean = F.aggregate(numbers, start, cut_part, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return found.withColumn("text", text).drop("secrets").select(*documents.columns)
