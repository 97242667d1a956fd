"""Personal data in texts: four kinds of identifiers by form, and more of them by context.

Identifiers with a checkable form (email, ip, card, phone) are found by pattern and serve as seeds.
The two words before a seed are a lexical pattern for its kind.  Patterns and the strings they introduce
form a graph that is scored in rounds (`good_patterns`): good patterns confirm loosely formed strings,
which in turn make further patterns good.  All strings that good patterns introduce are reported as well.

Everything runs on built-in expressions.

Defined results for odd input: a null text counts as empty and holds nothing; repeated rows are
reported alike; texts without any identifier keep an empty list; texts of any length are read whole; an
empty table gives no rows.  Other columns are kept, whatever their names, but for two called base and
spans, which the result replaces.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.llm.common import pack, staged, unpack

ROUNDS = 3
#: Distinct identifiers that a good pattern introduces, and their least share of all it introduces.
LEAST_SEEDS = 3
LEAST_SCORE = 0.6
#: Characters read back for the two words before an identifier, where they are no longer.
CONTEXT_CHARS = 60


class Kind(NamedTuple):
    """`hint` must occur for `form` to match, `form` finds seeds, `loose` finds strings that a context may confirm."""

    name: str
    hint: str
    form: str
    loose: str


LOCAL = r"[A-Za-z0-9._%+-]"
#: Each form starts where a run of its characters starts and never gives characters back, so a long
#: run without a match is read once.
KINDS = (
    Kind("email", "@", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    Kind("card", "", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
         r"(?<![0-9])(?:[0-9]{4}[. ]){3}[0-9]{4}(?![0-9])"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
         r"(?<![0-9A-Za-z.+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z])"),
)


def luhn(digits: Column) -> Column:
    """True for up to 20 digits whose Luhn sum ends in 0."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for i in range(20):
        digit = F.substring(padded, i + 1, 1).cast("int")
        total = total + (F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit) if i % 2 == 0 else digit)
    return total % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return luhn(F.regexp_replace(found, "[ -]", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(found, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string>>"


def spans(text: Column, rank: int, form: str, seed: bool) -> Column:
    """Matches of one kind with their places in code points, counted over the text between matches."""
    kind = KINDS[rank]
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    between = F.split(text, form)
    start = lambda state, x: state["at"] + F.char_length(x["gap"])
    placed = F.aggregate(
        F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("value")),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda state, x: F.struct(
            (start(state, x) + F.char_length(x["value"])).cast("bigint").alias("at"),
            F.concat(state["spans"], F.array(F.struct(
                start(state, x).cast("bigint").alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                (start(state, x) + F.char_length(x["value"])).cast("bigint").alias("end"), x["value"].alias("value")))).alias("spans"),
        ),
        lambda state: state["spans"],
    )
    kept = F.filter(placed, lambda s: is_valid(kind.name, s["value"])) if seed else placed
    hint = text.contains(kind.hint) if seed and kind.hint else text.rlike(form)
    return F.when(hint, kept).otherwise(F.array().cast(SPANS))


def listed(column: str | Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def words_before(text: Column, start: Column) -> Column:
    """The two words before a place in the text, in lower case, digits left out; empty if there are fewer.

    Reads `CONTEXT_CHARS` characters back, and further only where the words turn out longer.
    """
    def within(chars: Column | int) -> Column:
        back = F.reverse(F.substring(text, F.greatest(start - chars + 1, F.lit(1)).cast("int"), F.least(start, F.lit(chars)).cast("int")))
        # A word is whole if white space or the text's beginning comes before it.
        found = F.regexp_extract(back, r"^\s*+(\S++\s++\S++)\s", 1)
        return F.when(start <= chars, F.regexp_extract(back, r"^\s*+(\S++\s++\S++)", 1)).when(found != "", found)

    # The regular expression never goes back over a character, so a long word is read once.
    found = F.coalesce(within(CONTEXT_CHARS), within(100 * CONTEXT_CHARS), within(start))
    return F.regexp_replace(F.lower(F.reverse(found)), r"\s+|[0-9]+", " ")


def good_patterns(edges: DataFrame) -> DataFrame:
    """(kind, context) of the patterns that introduce identifiers, learned from seeds in rounds.

    `edges` links every context to each value it introduces: kind, context, value, seed.  A value counts
    for a pattern if it is a seed or if another good pattern introduces it; what only the pattern itself
    vouches for does not.  A pattern is good if enough of its values count, in number and in share.  So
    strings found in one context can make a second one good, which then finds more.
    """
    good = None
    for _ in range(ROUNDS):
        judged = edges.withColumn("counts", F.col("seed"))
        if good is not None:
            marked = edges.join(good.withColumn("own", F.lit(1)), ["kind", "context"], "left").fillna(0, ["own"])
            vouched = marked.groupBy("kind", "value").agg(F.sum("own").alias("all"))
            judged = marked.join(vouched, ["kind", "value"]).withColumn("counts", F.col("seed") | (F.col("all") > F.col("own")))
        good = staged(judged.groupBy("kind", "context").agg(F.count_if("counts").alias("n"), F.count("*").alias("values")).where(
            (F.col("n") >= LEAST_SEEDS) & (F.col("n") >= LEAST_SCORE * F.col("values"))).select("kind", "context"), "good-patterns")
    return good


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the text, with `base` (spans found by form) and `spans` (those and the ones found by context)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    by_form = lambda seed: F.array_sort(F.concat(*[spans(F.col("_whole"), i, k.form if seed else k.loose, seed) for i, k in enumerate(KINDS)]))
    with_context = lambda column: F.transform(column, lambda s: s.withField("context", words_before(F.col("_whole"), s["start"])))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = staged(
        pack(docs, text).select("_row", whole.alias("_whole")).withColumns(
            {"base": by_form(True), "_loose": by_form(False), "_at": F.monotonically_increasing_id()})
        .withColumn("_loose", F.when(F.size("_loose") > 0, with_context(F.filter("_loose", apart))))
        .withColumn("_seeds", F.when(F.size("base") > 0, with_context("base"))).drop("_whole"), "identifiers")

    instances = found.select("_at", F.inline("_seeds")).withColumn("seed", F.lit(True)).unionByName(
        found.select("_at", F.inline("_loose")).withColumn("seed", F.lit(False))).where("context <> ''")
    edges = staged(instances.groupBy("kind", "context", "value").agg(F.max("seed").alias("seed")), "identifier-contexts")
    more = instances.where(~F.col("seed")).join(good_patterns(edges), ["kind", "context"]).groupBy("_at").agg(
        F.collect_list(F.struct("start", "rank", "kind", "end", "value")).alias("_more"))
    return unpack(found.join(more, "_at", "left").withColumn(
        "spans", F.array_sort(F.concat("base", F.coalesce("_more", F.array().cast(SPANS))))), docs, text, ("base", "spans"))
