"""Personal data in text, found with DataFrame expressions only.

Addresses, card numbers and phone numbers in their standard forms are matched
and validated directly. For everything looser, wide patterns propose
candidates that may overlap; boosted trees judge each by its format and the
words around it, and a candidate counts when its score reaches a threshold
that was calibrated on examples the trees have not seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.runtime import materialize

_LOCAL = r"[A-Za-z0-9._%+-]"
# Possessive, and started only where a run of characters or a new search starts, so that long runs
# without a match take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for the pattern to be worth a search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": "\\+[0-9]"}
BASE_KINDS = tuple(PATTERNS)

# Numbers in a single format. The first two end in the middle of no other number of their format, so
# that none is missed where numbers stand side by side; the rest are tried where these do not fit.
_GROUPED = r"\(?[0-9]{3}\)?[\x20.-]{0,2}(?<![0-9])[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}"
_NATIONAL = (
    r"0[0-9](?:[\x20.-][0-9]{2}){4}|0[0-9]{2,4}[\x20/-][0-9]{6,8}"
    r"|0[0-9]{2}\x20[0-9]{4}\x20[0-9]{4}|0[0-9]{3}\x20[0-9]{3}\x20[0-9]{4}|0[0-9]{4}\x20[0-9]{3}\x20[0-9]{3}"
)
_UNBROKEN = r"[0-9]++(?:[./-][0-9]++)*+"
NUMBER_FORMATS = tuple(rf"(?<![A-Za-z0-9])(?:{f})(?![A-Za-z0-9])" for f in (_GROUPED, f"{_GROUPED}|{_NATIONAL}|{_UNBROKEN}"))

PROPOSALS = {
    "number": r"(?<![A-Za-z0-9])[(+]?[0-9](?:[().\x20/-]{0,3}[0-9])*+(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3}+)?+(?![A-Za-z0-9])",
    "masked_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[(\[]\x20?at\x20?[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]\x20?dot\x20?[)\]]\x20?)[A-Za-z0-9-]++)++",
}
PROPOSAL_HINTS = {"number": r"[0-9][().\x20/-]{0,3}[0-9]", "iban": r"[A-Z]{2}[0-9]{2}", "masked_email": r"[(\[]\x20?at\x20?[)\]]"}
NUMBER_DIGITS = (7, 15)  # fewest and most of a proposed number
KINDS = (*BASE_KINDS, *PROPOSALS)
CONTEXT = 32  # characters before a candidate that its features see

# Made-up examples to learn from; each # becomes a random digit. The first group is personal.
PERSONAL = (
    "call me on ###-###-####", "phone: (###) ###-####", "tel. ### ### ####", "mobile 0### #######", "fax ###.###.####",
    "my number is ###-###-####", "reach her at (###) ###-####", "SSN ###-##-####", "social security number ###-##-####",
    "ssn: ### ## ####", "passport number #########", "IBAN DE## #### #### #### #### ##", "account FR## #### #### #### #### ####",
    "pay to GB##NWBK##############", "iban: NL##ABNA##########", "write to ann.lee## (at) example (dot) org",
    "mail bob## [at] mail.example.com", "contact: joe_##(at)example.net",
)
IMPERSONAL = (
    "on ####-##-## we met", "dated ##/##/####", "from ##.##.#### on", "order ###-#######-####### shipped", "isbn ###-#-##-######-#",
    "version ##.##.####", "between #### and ####-####", "total ### ### ###", "part no. ##-####-##", "the years ####-####",
    "population ###.###.###", "invoice ########", "page ### of ###-####", "at ####-##-## ##.##", "measured ##.#### / ##.####",
    "model AB## CDEF GHIJ", "code XY##ABCD#### in stock", "ticket ###-###-###", "meet (at) noon ##", "id ##########", "ref. ### #### ###",
)
EXAMPLES_EACH = 60
PERSONAL_WORDS = r"(?i)\b(?:phone|tel|call|mobile|fax|number is|reach|ssn|social security|passport|iban|account|pay to|mail|write|contact)\b"
NEUTRAL_WORDS = r"(?i)\b(?:order|isbn|version|total|part|years?|population|invoice|page|measured|model|code|ticket|id|ref|dated?|on|from)\b"
PRECISION = 0.95


def _matches(text: Column, pattern: str, hint: str, valid: Callable[[Column], Column]) -> Column:
    """Array of (start, text, before, after) of the pattern's valid matches, leftmost and non-overlapping.

    The stretches between the matches and the matches themselves alternate,
    so adding up their lengths gives each match's place. Only valid matches
    join the result, which is copied each time it grows: long texts full of
    plain numbers stay cheap.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kind = "array<struct<start:int,text:string,before:string,after:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast(kind).alias("out"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        before = F.right(F.concat(state["last"], F.right(step["gap"], F.lit(CONTEXT))), F.lit(CONTEXT))
        match = F.struct(start.alias("start"), step["match"].alias("text"), before.alias("before"), step["after"].alias("after"))
        out = F.when(valid(step["match"]), F.concat(state["out"], F.array(match))).otherwise(state["out"])
        last = F.right(F.concat(before, step["match"]), F.lit(CONTEXT))
        return F.struct((start + F.length(step["match"])).alias("at"), last.alias("last"), out.alias("out"))

    nexts = F.transform(F.slice(gaps, 2, F.size(gaps)), lambda g: F.left(g, F.lit(1)))
    steps = F.zip_with(
        F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))),
        nexts,
        lambda s, n: F.struct(s["gap"].alias("gap"), s["match"].alias("match"), n.alias("after")),
    )
    spans = F.aggregate(steps, begin, add, lambda s: s["out"])
    return F.when(F.rlike(text, F.lit(hint)), spans).otherwise(F.array().cast(kind))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit at its end."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.rlike(p, F.lit(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    digits = _digits(text)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _span(match: Column, rank: int) -> Column:
    end = match["start"] + F.length(match["text"])
    return F.struct(match["start"].cast("long").alias("start"), F.lit(rank).alias("rank"), end.cast("long").alias("end"))


def _standard(text: Column, rank: int, kind: str) -> Column:
    found = _matches(text, PATTERNS[kind], HINTS[kind], lambda match: _valid(kind, match))
    return F.transform(found, lambda m: _span(m, rank))


def standard_spans(text: Column) -> Column:
    """Array of (start, rank, end) of valid standard forms, ``rank`` being the place in BASE_KINDS; in order."""
    return F.sort_array(F.concat(*[_standard(text, rank, kind) for rank, kind in enumerate(BASE_KINDS)]))


def _proposed(text: Column, rank: int, kind: str, pattern: str) -> Column:

    def valid(match: Column) -> Column:
        return F.length(_digits(match)).between(*NUMBER_DIGITS) if kind == "number" else F.lit(True)

    found = _matches(text, pattern, PROPOSAL_HINTS[kind], valid)

    def candidate(m: Column) -> Column:
        place = [_span(m, rank)[c].alias(c) for c in ("start", "rank", "end")]
        return F.struct(*place, *[m[c].alias(c) for c in ("text", "before", "after")])

    return F.transform(found, candidate)


def candidates(text: Column) -> Column:
    """Array of (start, rank, end, text, before, after) that the wide patterns propose.

    Candidates may overlap, and several patterns may propose the same one.
    """
    ranks = {kind: rank for rank, kind in enumerate(PROPOSALS, len(BASE_KINDS))}
    patterns = [*PROPOSALS.items(), *[("number", f) for f in NUMBER_FORMATS]]
    return F.concat(*[_proposed(text, ranks[kind], kind, pattern) for kind, pattern in patterns])


def _with_features(found: DataFrame) -> DataFrame:
    """Add the vector ``features`` to candidates."""
    text, before = F.col("text"), F.col("before")
    groups = F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))
    values = [
        F.col("rank"),
        F.length(text),
        F.length(_digits(text)),
        F.size(groups),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        F.length(F.try_element_at(groups, F.lit(-1))),
        F.length(F.try_element_at(groups, F.lit(1))),
        *[F.length(F.regexp_replace(text, f"[^{c}]", "")) for c in (r"\-", ".", r"\x20", "/", "(", "A-Z")],
        F.rlike(before, F.lit(PERSONAL_WORDS)),
        F.rlike(before, F.lit(NEUTRAL_WORDS)),
        F.rlike(before, F.lit("[A-Za-z0-9]$")),
        F.rlike("after", F.lit("^[A-Za-z0-9]")),
    ]
    named = found.withColumns({f"_f{i}": F.coalesce(v.cast("double"), F.lit(0.0)) for i, v in enumerate(values)})
    inputs = [f"_f{i}" for i in range(len(values))]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(named).drop(*inputs)


def labelled_candidates(spark: SparkSession, seed: int = 3) -> DataFrame:
    """Candidates in made-up sentences, with ``label`` 1 for personal ones and ``held_out`` for a third of them."""
    sentences = F.array(*[F.struct(F.lit(t).alias("template"), F.lit(float(t in PERSONAL)).alias("label")) for t in PERSONAL + IMPERSONAL])
    rows = spark.range(0, EXAMPLES_EACH, 1, 1).select("id", F.inline(sentences))
    letters = F.transform(
        F.split("template", ""),
        lambda c, i: F.when(c == "#", F.pmod(F.xxhash64(F.lit(seed), "id", "template", i), F.lit(10)).cast("string")).otherwise(c),
    )
    # Half of the sentences keep no more than the last word before the candidate.
    sentence = F.array_join(letters, "")
    shortened = F.when(F.col("id") % 2 == 0, sentence).otherwise(F.regexp_replace(sentence, r"^(?:[A-Za-z.:]+\x20)(?=[A-Za-z.:]+\x20)", ""))
    found = rows.select("id", "label", "template", F.inline(candidates(shortened))).dropDuplicates(["id", "before", "text", "rank"])
    # A part of a personal number is none itself.
    whole = F.max(F.length("text")).over(Window.partitionBy("id", "rank", "template"))
    found = found.withColumn("label", F.when(F.length("text") == whole, F.col("label")).otherwise(0.0)).drop("template")
    return _with_features(found).withColumn("held_out", F.col("id") % 3 == 2)


def train_judge(spark: SparkSession) -> tuple[GBTClassificationModel, dict[int, float]]:
    """Boosted trees, and for each rank a score above which PRECISION of held-out candidates are personal."""
    examples = labelled_candidates(spark).select("id", "rank", "label", "held_out", "features").cache()
    judge = GBTClassifier(maxIter=12, maxDepth=4, seed=1).fit(examples.where("not held_out"))
    scored = _scored(judge, examples.where("held_out"))
    from_top = Window.partitionBy("rank").orderBy(F.desc("score"))
    judged = scored.withColumns(
        {
            "precision": F.avg("label").over(from_top.rangeBetween(Window.unboundedPreceding, 0)),
            "next": F.coalesce(F.lead("score").over(from_top), F.lit(0.0)),
        }
    )
    # Halfway to the next lower score, as nothing seen lies between the two.
    lowest = judged.where(F.col("precision") >= PRECISION).groupBy("rank").agg(F.min(F.struct("score", "next")).alias("last"))
    thresholds = {r["rank"]: (r["last"].score + r["last"].next) / 2 for r in lowest.collect()}
    examples.unpersist()
    return judge, thresholds


def _scored(judge: GBTClassificationModel, found: DataFrame) -> DataFrame:
    return judge.transform(found).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of each document: ``id`` and ``spans``, an array of (kind, start, end).

    Spans are in code points, ordered by start and then by KINDS. Standard
    forms are always reported. Judged candidates are added where they overlap
    no standard form and no added candidate with a better score (of equal scores
    the first and longest stays). Null and clean texts have an empty array; one row
    comes back per input row, repeated and null ids included.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    searched = docs.select(F.col(f"`{id_column}`").alias("id"), standard_spans(text).alias("standard"), candidates(text).alias("proposed"))
    searched = searched.withColumn("row", F.monotonically_increasing_id())
    free = F.filter("proposed", lambda c: ~F.exists("standard", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    searched = materialize(searched.withColumn("proposed", free), spark, "personal")

    judge, thresholds = train_judge(spark)
    found = _scored(judge, _with_features(searched.select("row", F.inline("proposed"))))
    limit = F.create_map(*[F.lit(v) for pair in ({-1: 2.0} | thresholds).items() for v in pair])[F.col("rank")]
    chosen = found.where(F.col("score") >= limit).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct(F.negative("score").alias("order"), "start", F.negative("end").alias("_"), "rank", "end"))).alias("found")
    )
    nothing = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")

    def add(taken: Column, c: Column) -> Column:
        span = F.struct(c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"))
        covered = F.exists(taken, lambda o: (o["start"] < c["end"]) & (c["start"] < o["end"]))
        return F.when(covered, taken).otherwise(F.concat(taken, F.array(span)))

    added = F.aggregate(F.coalesce("found", F.array().cast(chosen.schema["found"].dataType)), nothing, add)
    names = F.array(*map(F.lit, KINDS))
    everything = F.sort_array(F.concat("standard", added))
    named = F.transform(everything, lambda s: F.struct(F.element_at(names, s["rank"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return searched.join(chosen, "row", "left").select("id", named.alias("spans"))
