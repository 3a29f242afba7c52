"""Personal data in text, and the words around it that would give it away.

Addresses and numbers are found by patterns.  Masking them is not enough where
the words next to one hardly occur anywhere else: whoever knows the corpus can
tell from them what was masked.  How much a term reveals is estimated from the
whole corpus, as the share of the entity's information that the term carries:

    disclosure = PMI(entity; term) / IC(entity)

with IC(e) = -log p(e) and PMI(e; t) = log p(e | t) / p(e).  It comes close to 1
for a term that occurs with that entity only.  p(e | t) is discounted, so that a
term seen once tells less than one seen often, and no entity is too rare.  Terms beyond one threshold are generalised,
beyond a higher one removed.  Built-in expressions do all of the work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.columns import keeps_columns
from courtside.llm.storage import written

#: Disclosure from which a term is generalised, and removed.
GENERALISE, REMOVE = 0.9, 0.97
#: Taken off the times that an entity and a term occur together.
DISCOUNT = 0.4
#: What may stand before and after a term: space, with opening or closing punctuation.
_OPEN, _CLOSE = r"(?<![^\s\"'(\[«“„‘])", r"(?=[\"')\]»”’.,;:!?]*+(?:\s|$))"
#: A word of three letters or more; hyphens and apostrophes inside a name belong to it.
TERM = _OPEN + r"\p{L}(?:['’-]?\p{L}){2,}+" + _CLOSE
_BLOCK = 128


@dataclass(frozen=True)
class Kind:
    """Personal data of one kind: matches of ``pattern`` that pass ``check``.

    Patterns never give a character back once matched (``++``) and start at the
    beginning of a run or where the last match ended (``\\G``), so that very
    long runs of digits or letters are read once.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]


_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_digits = lambda x: F.regexp_replace(x, "[^0-9]", "")

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda x: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda x: x.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda x: F.length(_digits(x)).between(16, 19) & F.call_function("luhn_check", _digits(x))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(8, 15)),
)


def located(rows: DataFrame, found: dict[str, tuple[Column, str]]) -> DataFrame:
    """For each name -> (text, pattern), add the matches as an array ``name`` of (value, start, end, before, after).

    Places count code points, the end exclusive; before and after are the text
    up to the neighbouring matches.  A start is the sum of all lengths before
    it; summing blocks first keeps that cheap for texts with very many matches.
    """
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    part = lambda name, what: F.col(f"_{name}_{what}")
    def stage(what: str, make: Callable[[str], Column]) -> None:
        nonlocal rows
        rows = rows.withColumns({f"_{name}_{what}": make(name) for name in found})

    stage("value", lambda n: F.regexp_extract_all(found[n][0], F.lit(found[n][1]), F.lit(0)))
    some = lambda n: F.size(part(n, "value")) > 0
    stage("gap", lambda n: F.when(some(n), F.split(found[n][0], found[n][1], -1)))
    stage("size", lambda n: F.when(some(n), F.transform(part(n, "value"), lambda v, i: F.length(v) + F.length(F.get(part(n, "gap"), i)))))
    stage("block", lambda n: F.when(some(n), F.transform(
        F.sequence(F.lit(0), F.floor((F.size(part(n, "size")) - 1) / _BLOCK).cast("int")),
        lambda b: total(F.slice(part(n, "size"), b * _BLOCK + 1, F.lit(_BLOCK))))))
    stage("ahead", lambda n: F.when(some(n), F.transform(part(n, "block"), lambda _, b: total(F.slice(part(n, "block"), F.lit(1), b)))))

    def spans(n: str) -> Column:
        def one(value: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            gap = F.get(part(n, "gap"), i)
            start = F.get(part(n, "ahead"), block) + total(F.slice(part(n, "size"), block * _BLOCK + 1, i - block * _BLOCK)) + F.length(gap)
            return F.struct(value.alias("value"), start.alias("start"), (start + F.length(value)).alias("end"),
                            gap.alias("before"), F.get(part(n, "gap"), i + 1).alias("after"))
        return F.when(some(n), F.transform(part(n, "value"), one))

    rows = rows.withColumns({name: spans(name) for name in found})
    return rows.drop(*(f"_{name}_{what}" for name in found for what in ("value", "gap", "size", "block", "ahead")))


def with_entities(docs: DataFrame, text_col: str) -> DataFrame:
    """Add an array of located entities for each kind, named like ``_email``; empty for null texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = located(docs, {f"_{k.name}": (text, k.pattern) for k in KINDS})
    none = F.filter(F.array(F.struct(F.lit("").alias("value"), F.lit(0).alias("start"), F.lit(0).alias("end"),
                                     F.lit("").alias("before"), F.lit("").alias("after"))), lambda x: F.lit(False))
    real = lambda kind: F.filter(f"_{kind.name}", lambda x: kind.check(x["value"]))
    return rows.withColumns({f"_{k.name}": F.coalesce(real(k), none) for k in KINDS})


def revealing_terms(entities: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """(key, entity, term, start, end, disclosure) for the terms to generalise or remove.

    ``entities`` has the arrays of ``with_entities`` and a key for each text.
    Terms are looked for on the line of the entity and the lines above and below,
    up to the next entity of the same kind.  An occurrence that is near two
    mentions of an entity counts once.
    """
    one = entities.select("key", F.explode(F.concat(*(f"_{k.name}" for k in KINDS))).alias("x")).select(
        "key", F.lower("x.value").alias("entity"), F.col("x.start").alias("at"), F.col("x.end").alias("end_at"),
        F.substring_index("x.before", "\n", -2).alias("left"), F.substring_index("x.after", "\n", 2).alias("right"))
    known = written(one, "entities")
    often = known.groupBy("entity").agg(F.count("*").alias("n"))
    near = located(known.join(often, "entity"), {"on_left": (F.col("left"), TERM), "on_right": (F.col("right"), TERM)})
    shift = lambda side, by: F.coalesce(F.transform(side, lambda x: F.struct(
        F.lower(x["value"]).alias("term"), (x["start"] + by).alias("start"), (x["end"] + by).alias("end"))), F.array().cast("array<struct<term:string,start:int,end:int>>"))
    around = written(near.select("key", "entity", "n", F.inline(F.concat(
        shift("on_left", F.col("at") - F.length("left")), shift("on_right", F.col("end_at"))))), "terms")
    both = around.distinct().groupBy("entity", "n", "term").agg(F.count("*").alias("together"))
    everywhere = (
        docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("term").agg(F.count("*").alias("occurrences"))
    )
    texts = F.lit(float(max(2, docs.count())))
    information = F.greatest(F.log(texts / F.col("n")), F.lit(1e-9))
    disclosure = 1 + F.log(F.least((F.col("together") - DISCOUNT) / F.col("occurrences"), F.lit(1.0))) / information
    found = both.join(everywhere, "term").withColumn("disclosure", disclosure).where(F.col("disclosure") >= GENERALISE)
    return around.join(found.select("entity", "term", "disclosure"), ["entity", "term"])


def key_of(id_col: str, text: Column) -> Column:
    """128 bits that stand for an id and its text."""
    return F.struct(F.xxhash64(id_col, text).alias("a"), F.xxhash64(F.lit("b"), text, id_col).alias("b"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where personal data, and terms that reveal it, stand in each text.

    Returns (id_col, email, ip, card, phone, term): arrays of "kind:start:end",
    in text order, with places in code points and the end exclusive.  One row
    for each distinct pair of id and text; null and empty texts have none.
    """
    keyed = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", key_of(id_col, F.col("text")))
    entities = written(with_entities(keyed, "text").drop("text"), "personal")
    places = lambda kind: F.transform(
        f"_{kind}", lambda x: F.concat_ws(":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string")))
    terms = (
        revealing_terms(entities, keyed, "text").select("key", "start", "end").distinct()
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_term"))
    )
    return (
        entities.dropDuplicates(["key"]).join(terms, "key", "left")
        .select(id_col, *(places(k.name).alias(k.name) for k in KINDS),
                F.coalesce(places("term"), F.array().cast("array<string>")).alias("term"))
    )


@keeps_columns
def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mask personal data in ``text_col``; of the terms that reveal it, generalise or remove those of the same text.

    An entity becomes its kind in brackets, a generalised term ``[WORD]``.
    Texts without personal data, null texts and all other columns stay as they are.
    """
    keyed = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", key_of(id_col, F.col("text")))
    some = F.col("text").rlike("|".join(f"(?:{k.pattern})" for k in KINDS))
    terms = revealing_terms(with_entities(keyed.where(some), "text").drop("text"), keyed, "text").groupBy("key").agg(
        F.collect_set(F.when(F.col("disclosure") < REMOVE, F.col("term"))).alias("_general"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE, F.col("term"))).alias("_gone"))
    text = F.col(f"`{text_col}`")

    def masked(kind: Kind) -> Column:
        parts = F.regexp_extract_all("_text", F.lit(kind.pattern), F.lit(0))
        gaps = F.split("_text", kind.pattern, -1)
        names = F.transform(parts, lambda x: F.when(kind.check(x), F.lit(f"[{kind.name.upper()}]")).otherwise(x))
        return F.when(F.col("_text").rlike(kind.pattern), F.array_join(F.flatten(F.transform(
            F.arrays_zip(gaps.alias("gap"), names.alias("name")), lambda x: F.array(x["gap"], F.coalesce(x["name"], F.lit(""))))), "")).otherwise(F.col("_text"))

    # terms hold letters, hyphens and apostrophes only, so they need no quoting in a pattern
    any_of = lambda terms: F.concat(F.lit(f"(?iu){_OPEN}(?:"), F.array_join(terms, "|"), F.lit(f"){_CLOSE}"))
    without = lambda terms, by: F.when(F.size(terms) > 0, F.regexp_replace("_text", any_of(F.col(terms)), F.lit(by))).otherwise(F.col("_text"))
    rows = (
        docs.withColumn("_text", text).withColumn("_key", key_of(id_col, F.coalesce(text, F.lit(""))))
        .join(terms.withColumnRenamed("key", "_key"), "_key", "left")
        .withColumn("_text", without("_gone", "")).withColumn("_text", without("_general", "[WORD]"))
    )
    for kind in KINDS:
        rows = rows.withColumn("_text", masked(kind))
    return rows.withColumn(text_col, F.col("_text")).select(*(F.col(f"`{c}`") for c in docs.columns))


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = [k.name for k in KINDS]
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(F.array_join(F.concat(*kinds), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*kinds, "term"), ",").alias("spans"))
