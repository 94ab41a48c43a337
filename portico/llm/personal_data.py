"""Personal data in free text: fixed patterns, then contexts learned from them.

Fixed patterns find e-mail and IP addresses, card and phone numbers. These are
the seeds. Numbers, also in groups, and other tokens with a digit or ``@`` are
instances; the word before one and its class (number, address or mixed) are a
lexical pattern. Patterns and instances score each other in turns; what a trusted
pattern introduces is personal data too, even where no fixed pattern fits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.llm.texts import bind, text_key

KINDS = ("email", "ip", "card", "phone")
# A match may begin where the last one ended or where its first run of characters begins; trying
# every later start of such a run could find nothing new. ``++`` never gives characters back.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap tests that any text with a match passes.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
# A number with its groups, else all up to the next space. Punctuation around it is cut off later.
TOKEN = (r"(?:(?<![^\s])|\G)[^\s\p{L}0-9@]*+(?:[0-9](?:[\x20()./-]{0,3}+[0-9])*+(?![^\s\p{P}\p{S}]|[@_])"
         r"|[^\s0-9@]*+[0-9@]\S*+)")
CORE = r"(?s)[+(]*[\p{L}0-9@](?:.*[\p{L}0-9@])?"
LEAST_CHARS = 6  # shorter numbers and tokens tell nobody apart
SETTLED = 1e-3  # change of all scores together at which they count as settled
TRUST = 0.8  # share of a pattern's instances that are known for it to be trusted
SUPPORT = 5  # different known instances that a trusted pattern needs
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    back = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: bind(F.ltrim(p, F.lit("0")), lambda n: (
            F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))))
    if kind == "card":
        return bind(_digits(value), lambda d: F.when(F.length(d).between(13, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches with the text before each and their places in code points."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))


def pattern_spans(text: Column, kind: str) -> Column:
    """Spans of one fixed pattern, leftmost first, without overlaps."""
    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(_valid(kind, match["value"]), F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(F.filter(matches(text, PATTERNS[kind]), lambda m: m["value"].isNotNull()), begin, step,
                        lambda state: state["spans"])
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(SPANS))


def identifier_tokens(text: Column) -> Column:
    """Numbers and tokens with a digit or ``@``: place, class with the word before, and a hash."""
    kind = "array<struct<start:int,end:int,context:string,value:bigint>>"

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        before = F.lower(F.regexp_extract(F.right(match["gap"], F.lit(30)), r"(\S+)\s+$", 1))

        def token(core: Column) -> Column:
            start = begin + F.instr(match["value"], core) - 1
            group = F.when(core.contains("@"), "@").when(core.rlike(r"\p{L}"), "a9").otherwise("9")
            return F.struct(start.alias("start"), (start + F.length(core)).alias("end"),
                            F.concat_ws(" ", before, group).alias("context"), F.xxhash64(core).alias("value"))
        found = F.transform(F.filter(F.array(F.regexp_extract(match["value"], CORE, 0)),
                                     lambda core: F.length(core) >= LEAST_CHARS), token)
        return F.struct((begin + F.length(match["value"])).alias("at"), F.concat(state["tokens"], found).alias("tokens"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("tokens"))
    return F.when(text.rlike("[0-9@]"), F.aggregate(
        F.filter(matches(text, TOKEN), lambda m: m["value"].isNotNull()), begin, step,
        lambda state: state["tokens"])).otherwise(F.array().cast(kind))


def trusted_contexts(tokens: DataFrame, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """Contexts that mark personal data, with its kind.

    ``tokens`` has ``context``, ``value`` and ``kind`` (null unless a fixed
    pattern found the token). A context's score for a kind is the mean score of
    its different values; an unknown value takes the best mean of its trusted
    contexts in the next round, until scores have settled; the score of a value
    never falls. All tokens of the corpus take part.
    """
    graph = tokens.groupBy("context", "value").agg(F.max("kind").alias("kind"))
    kinds = graph.where("kind is not null").select("context", "kind").distinct()
    known = graph.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind")).withColumn("score", F.lit(1.0))
    before = None
    while True:
        scored = graph.select("context", "value").join(known, "value", "left")
        sizes = scored.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
        trusted = (scored.where("kind is not null").groupBy("context", "kind")
                   .agg(F.sum("score").alias("sum"), F.count(F.lit(1)).alias("hits")).join(sizes, "context")
                   .withColumn("score", F.col("sum") / F.col("n"))
                   .where((F.col("score") >= trust) & (F.col("hits") >= support))
                   .join(kinds, ["context", "kind"], "left_semi").select("context", "kind", "score").checkpoint())
        total = trusted.agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        if total == 0 or (before is not None and abs(total - before) < SETTLED):
            return trusted.groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        before = total
        found = graph.where("kind is null").select("context", "value").join(trusted, "context")
        learned = found.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"),
                                             F.max("score").alias("score"))
        known = (known.unionByName(learned).groupBy("value")
                 .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("score"))
                 .checkpoint())


def known_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """All identifier tokens with the kind of the fixed pattern that found them, if any."""
    value = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[pattern_spans(value, kind) for kind in KINDS])
    marked = docs.where(value.rlike("[0-9@]")).select(text_key(text).alias("_key"), value.alias("_text"), base.alias("_base"))
    return (marked.select("_key", "_base", F.explode(identifier_tokens(F.col("_text"))).alias("t"))
            .select("_key", "t.*", F.get(F.filter("_base", lambda s: (s["start"] < F.col("t.end")) & (
                s["end"] > F.col("t.start"))), F.lit(0))["kind"].alias("kind")).checkpoint())


def found_again(docs: DataFrame, text: str = "text", trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """How well contexts do without the fixed patterns: per kind, ``hidden`` and ``found``.

    A quarter of all values, picked by hash, is left out while contexts are learned.
    Of those that a fixed pattern had found, ``found`` stand in a context of their kind.
    """
    tokens = known_tokens(docs, text).withColumn("hidden", F.pmod(F.xxhash64("value"), F.lit(4)) == 0)
    contexts = trusted_contexts(tokens.where("not hidden"), trust, support).withColumnRenamed("kind", "told")
    values = (tokens.where("hidden and kind is not null").join(contexts, "context", "left").groupBy("kind", "value")
              .agg(F.max(F.coalesce(F.col("told") == F.col("kind"), F.lit(False))).alias("found")))
    return values.groupBy("kind").agg(F.count(F.lit(1)).alias("hidden"), F.count_if("found").alias("found"))


def find_personal_data(docs: DataFrame, text: str = "text", trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, arrays of (kind, start, end).

    Places count code points, the end is exclusive, and spans are sorted by kind
    (e-mail, IP, card, phone) and place. ``base_spans`` are the matches of the
    fixed patterns; ``spans`` adds tokens in trusted contexts that overlap none
    of them. A null or empty text has none. Columns of ``docs`` with these names
    are replaced.
    """
    kept = [c for c in docs.columns if c not in ("base_spans", "spans")]
    value = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[pattern_spans(value, kind) for kind in KINDS])
    rows = docs.select(*kept, text_key(text).alias("_key"), base.alias("base_spans"))
    tokens = known_tokens(docs, text)
    contexts = trusted_contexts(tokens, trust, support)
    added = (tokens.where("kind is null").drop("kind").join(contexts, "context").groupBy("_key")
             .agg(F.collect_set(F.struct("kind", "start", "end")).alias("_added")))
    order = {kind: i for i, kind in enumerate(KINDS)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    merged = F.transform(F.array_sort(F.transform(F.concat("base_spans", "_added"), lambda s: F.struct(
        rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(added, "_key", "left").select(
        *kept, "base_spans", F.when(F.col("_added").isNull(), F.col("base_spans")).otherwise(merged).alias("spans"))
