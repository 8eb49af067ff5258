"""Find credentials in whole texts with a trigram index.

Each rule's regular expression is turned into a Boolean trigram query.  The documents' postings
for the trigrams that any query asks for are intersected per document, which leaves the candidates
of each rule; only those are searched with the expression.  A rule without a mandatory trigram
(runs of hexadecimal digits) is searched in every text.  Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.joins import small_or_shuffled
from reelhouse.llm.text import quoted
from reelhouse.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, left to right, whose group ``group`` has at least ``least`` characters.

    A length that a whole match needs stands in the pattern, where it lets a search skip shorter
    runs; a length of one group must not, as a match that is too short still uses up its text.
    """

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``doc_id, trigram`` for the given trigrams (lower case) that a text contains in either case."""
    text = F.lower("text")
    found = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, kinds``: the rules with mandatory trigrams whose query the document meets."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    wanted = sorted({t for q in queries.values() for clause in q for some in clause for t in some})
    if not wanted:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)

    def holds(query) -> Column:
        has_all = lambda some: F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(some))))) == len(some)
        return reduce(Column.__and__, (reduce(Column.__or__, map(has_all, clause)) for clause in query))

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return (postings(docs, wanted).groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
            .select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """``start, rank, kind, end`` (code points, end exclusive) of a rule's kept matches.

    The text between the matches gives their positions: a match starts after all earlier pieces
    and matches.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.char_length(pair["between"])
        end = begin + F.char_length(pair["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), pair["found"].alias("value")))).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    spans = F.aggregate(pairs, start, step)["spans"]
    kept = F.filter(spans, lambda s: F.char_length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(kept, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), s["end"]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with the column ``secrets`` (or ``column``): an array of ``start, rank, kind, end`` in order of position.

    Positions count code points; ``end`` is exclusive.  Null and empty texts have an empty array.
    Rows with the same or no id are searched each on its own; every column of ``docs`` is kept,
    and a column of the new one's name is replaced.  An empty table gives no rows.
    """
    found = candidates(docs.select("doc_id", "text"), rules).select(
        F.col("doc_id").alias("_candidate_id"), F.col("kinds").alias("_kinds"))
    joined = docs.join(small_or_shuffled(found), F.col("doc_id").eqNullSafe(F.col("_candidate_id")), "left")
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    spans = []
    for rank, rule in enumerate(rules):
        candidate = F.array_contains("_kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        spans.append(F.when(candidate & F.rlike(text, F.lit(rule.pattern)), _spans(text, rule, rank)).otherwise(none))
    return (joined.withColumn(column, F.array_sort(F.concat(*spans)))
            .drop("_candidate_id", "_kinds"))


def redact(docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; overlapping secrets become one mark."""
    column = max(docs.columns, key=len) + "_secrets"  # no column of the table has this name
    def step(done: Column, span: Column) -> Column:
        begin, end = span["start"], span["end"]
        before = F.substring("text", done["at"] + 1, begin - done["at"])
        return F.struct(F.greatest(done["at"], end).alias("at"),
                        F.when(begin >= done["at"], F.concat(done["text"], before, F.lit(mark))).otherwise(done["text"]).alias("text"))

    done = F.aggregate(quoted(column), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step)
    rest = F.substring("text", done["at"] + 1, F.char_length("text"))
    found = find_secrets(docs, rules, column)
    text = F.when(F.size(quoted(column)) > 0, F.concat(done["text"], rest)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*map(quoted, docs.columns))
