"""Personal data in whole texts: by form, and by the words in front of it.

Mail and network addresses, card and phone numbers are found by their form.  They are the seeds of a
search for identifiers of other forms: the token before a seed ("phone:", "card") is a pattern, and
everything that looks like a number or an address is an instance.  Both are scored in turns.  A
pattern is as good as the share of its occurrences in all texts that known instances follow, an
instance as good as the patterns that it follows.  Instances of good patterns are reported and make
further patterns known.  Everything is a column expression or a join of Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.joins import small_or_shuffled, stored

BLOCK = 200  # spans
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a value have a valid check digit: every second one from the right counts double."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(digits, F.lit(0), lambda a, b: a + b) % 10 == 0


def _number_of_digits(value: Column, least: int, most: int) -> Column:
    return F.char_length(_digits(value)).between(least, most)


def _is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Form:
    """Matches of ``pattern``, left to right, of which those that fail ``valid`` are dropped.

    The patterns are written so that a search never reads a long run of characters twice and never
    nests with its length.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


FORMS = (
    Form("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Form("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address),
    Form("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", lambda v: _number_of_digits(v, 12, 19) & passes_luhn(v)),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: _number_of_digits(v, 9, 15)),
)
#: What an identifier of unknown form may look like: a number of some length, or text around an "@".
NUMBER = r"(?<![\p{L}\p{N}])[(+]?[0-9](?:[\x20()./-]{0,2}[0-9]){5,24}+(?![\p{L}\p{N}])"
ADDRESS = r"(?<!\S)[^\s@]++@[^\s@]++"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def located(text: Column, pattern: str) -> Column:
    """``start, end, value, before`` of a pattern's matches (code points, end exclusive; ``before``: up to 40 of the
    characters between the match and the one before it).  A match starts after all earlier matches
    and the pieces of text between them.

    An array is copied whenever something is added to it, so the spans are put together in blocks.
    """
    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    none = lambda kind: F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.char_length(pair["between"])
        end = begin + F.char_length(pair["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("value"),
                                                                             F.substring(pair["between"], -40, 40).alias("before")))).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        inside = F.aggregate(block, F.struct(done["at"], F.array().cast(kind).alias("spans")), add)
        return _once(inside, lambda x: F.struct(x["at"], F.concat(done["spans"], F.array(x["spans"])).alias("spans")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("between"))  # the last one has no match
    blocks = _once(pairs, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 2) / BLOCK).cast("int")),
                                                lambda b: F.slice(p, b * BLOCK + 1, F.least(F.lit(BLOCK), F.size(p) - 1 - b * BLOCK))))
    spans = F.flatten(F.aggregate(blocks, none(f"array<{kind}>"), add_block)["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(kind))


def find_by_form(text: Column, forms: tuple[Form, ...] = FORMS) -> Column:
    """An array of ``start, rank, kind, end, value, before`` in order of position."""
    spans = []
    for rank, form in enumerate(forms):
        found = located(text, form.pattern)
        kept = F.filter(found, lambda s: form.valid(s["value"])) if form.valid else found
        spans.append(F.transform(kept, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), F.lit(form.kind).alias("kind"), s["end"], s["value"], s["before"])))
    return F.array_sort(F.concat(*spans))


def occurrences(texts: DataFrame) -> DataFrame:
    """``doc, start, end, look, kind, value, token`` of every identifier in ``texts`` (``doc, text``).

    ``kind`` is null for identifiers of unknown form; these never overlap the others.  ``token`` is what
    white space separates from it in front, in lower case; identifiers without one are left out.
    """
    def described(span: Column, look: Column, kind: Column) -> Column:
        return F.struct(span["start"], span["end"], look.alias("look"), kind.alias("kind"), span["value"],
                        F.lower(F.regexp_extract(span["before"], r"(?:^|\s)(\S{1,30})\s{1,3}$", 1)).alias("token"))

    known = F.transform("seeds", lambda s: described(s, F.when(s["kind"] == "email", "address").otherwise("number"), s["kind"]))

    def others(look: str, pattern: str) -> Column:
        apart = F.filter(located(F.col("text"), pattern), lambda s: ~F.exists("seeds", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.transform(apart, lambda s: described(s, F.lit(look), F.lit(None).cast("string")))

    unknown = others("number", NUMBER), others("address", ADDRESS)
    return (texts.withColumn("seeds", find_by_form(F.col("text")))
            .select("doc", F.explode(F.concat(known, *unknown)).alias("found")).select("doc", "found.*").where("token <> ''"))


def learn_patterns(found: DataFrame, docs: DataFrame, rounds: int = 3, least_values: int = 5, least_score: float = 0.5) -> DataFrame:
    """``token, kind, score`` of the good patterns.

    found: see :func:`occurrences`; docs: all texts, in which the tokens are counted.  A pattern needs
    ``least_values`` different known instances, so copies of a text prove nothing, and a score of
    ``least_score``: the share of the token's occurrences that known instances of the kind follow.
    """
    values = stored(found.groupBy("token", "look", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    # Only tokens that precede enough different instances can become patterns.
    tokens = small_or_shuffled(values.groupBy("token").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= least_values).select("token"))
    uses = stored(docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("token")).join(tokens, "token").groupBy("token").agg(F.count(F.lit(1)).alias("uses")))
    edges = stored(values.join(small_or_shuffled(uses), "token"))
    known = edges.where("kind is not null").groupBy("look", "value", "kind").agg(F.lit(1.0).alias("belief"))
    for _ in range(rounds):
        patterns = stored(edges.drop("kind").join(small_or_shuffled(known), ["look", "value"])
                          .groupBy("token", "kind", "look").agg(F.sum(F.col("n") * F.col("belief")).alias("hits"), F.count(F.lit(1)).alias("values"), F.first("uses").alias("uses"))
                          .where(F.col("values") >= least_values)
                          .select("token", "kind", "look", (F.col("hits") / F.col("uses")).alias("score")).where(F.col("score") >= least_score))
        learned = (edges.where("kind is null").drop("kind").join(small_or_shuffled(patterns), ["token", "look"])
                   .groupBy("look", "value").agg(F.max(F.struct("score", "kind")).alias("best")).select("look", "value", "best.kind", F.col("best.score").alias("belief")))
        known = edges.where("kind is not null").groupBy("look", "value", "kind").agg(F.lit(1.0).alias("belief")).unionByName(learned)
    return patterns


def find_personal_data(docs: DataFrame, rounds: int = 3, least_values: int = 5, least_score: float = 0.5) -> DataFrame:
    """``docs`` with ``by_form`` and ``by_context``: arrays of ``start, rank, kind, end`` in order of position.

    Positions count code points; ``end`` is exclusive.  ``by_context`` has identifiers of other forms
    behind a token that mostly stands before personal data; they have the kind of that data and
    never overlap what was found by form.  Null and empty texts have empty arrays.  Rows with the
    same or no id are searched each on its own, every column of ``docs`` is kept, and columns named
    like the two are replaced.
    """
    key = F.struct("doc_id", F.xxhash64("text"))  # rows equal in both have equal spans
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(key.alias("doc"), text.alias("text"))
    found = stored(occurrences(texts))
    good = small_or_shuffled(learn_patterns(found, texts, rounds, least_values, least_score))
    ranks = F.create_map(*(F.lit(x) for rank, form in enumerate(FORMS) for x in (form.kind, rank)))
    added = (found.where("kind is null").drop("kind").join(good, ["token", "look"])
             .groupBy("doc", "start", "end").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))
             .groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", ranks[F.col("kind")].alias("rank"), "kind", "end"))).alias("spans")))
    added = small_or_shuffled(added.select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans")))
    by_form = F.transform(find_by_form(text), lambda s: s.dropFields("value", "before")).cast(SPAN)
    return (docs.drop("by_form", "by_context").join(added, key.eqNullSafe(F.col("_doc")), "left")
            .withColumn("by_form", by_form).withColumn("by_context", F.coalesce("_spans", F.array()).cast(SPAN)).drop("_doc", "_spans"))
