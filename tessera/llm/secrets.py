"""Secrets in text: known forms, and strings too random to be words.

Three patterns find assignments, access keys and long hexadecimal strings.  Any
other long string is put to a test battery.  Its encoding is inferred (hex,
base32 or base64), and under that encoding it must look uniform (chi-squared),
change sides of the middle as often as chance does (runs), and not follow from
the symbol before (serial correlation).  It must also be far likelier as a random
string than as words or a number.  That likelihood ratio is an e-value: it grows
with the string's length, and the Benjamini-Hochberg step for e-values over all
strings tested in the whole table bounds the share of false finds.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import table

#: Kinds in the order that ties take, their patterns, and the group and length that a match must have.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = {"assign": (ASSIGN, 2, 8), "access": ("AKIA[A-Z0-9]{12,}", 0, 16), "hex": ("[0-9a-f]{32,}", 0, 32)}
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Share of false finds among random strings, and least chance of a random string's worst test.
FALSE_SHARE, BATTERY_LEVEL = 0.01, 0.01
#: E-values are counted by their logarithm in steps of a 16th; beyond the last, any number of strings lets one pass.
STEP, LAST_STEP = 16, 16 * 64

BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEX = "0123456789abcdef"
#: Percentages of the letters a to z in English prose.
LETTER_PERCENT = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once, however often and in whatever lambda ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sums_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Arrays grow by copying, so the numbers are summed up in blocks of about the
    square root of their count.
    """
    grow = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    zero = F.array(F.lit(0))

    def blocks(all_numbers: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_numbers))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.size(all_numbers) - 1, size),
                           lambda i: F.aggregate(F.slice(all_numbers, i + 1, size), zero, grow))  # the last one is the block's total

    def joined(sums: Column) -> Column:
        starts = F.aggregate(sums, zero, lambda total, block: grow(total, F.element_at(block, -1)))
        return F.flatten(F.transform(F.arrays_zip(sums.alias("sums"), starts.alias("start")), lambda b: F.coalesce(
            F.transform(F.slice(b["sums"], 1, F.size(b["sums"]) - 1), lambda x: x + b["start"]), F.array().cast("array<int>"))))

    return F.when(F.size(numbers) > 0, _with(numbers, lambda own: _with(blocks(own), joined))).otherwise(F.array().cast("array<int>"))


def _matches(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost matches, those too short dropped, as an array of start, rank, end, kind and string.

    The pieces between matches give their places: splitting and extracting go by
    the same matches.
    """
    regex = F.lit(pattern)
    found = F.struct(F.transform(F.split(text, pattern, -1), F.length).alias("before"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                     F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length).alias("size"))
    sizes = lambda x: F.transform(x["match"], lambda m, i: F.get(x["before"], i) + F.length(m))

    def span(x: Column, sums: Column) -> Callable[[Column, Column], Column]:
        def of(match: Column, i: Column) -> Column:
            start = F.get(sums, i) + F.get(x["before"], i)
            return F.when(F.get(x["size"], i) >= least, F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"), F.lit(kind).alias("kind"), match.alias("string")))
        return of

    spans = _with(found, lambda x: _with(_sums_before(sizes(x)), lambda sums: F.array_compact(F.transform(x["match"], span(x, sums)))))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,string:string>>"))


def _above(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, within 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _log_natural() -> Column:
    """Log-probability of each base64 symbol in words and identifiers: mostly lower-case letters."""
    whole = sum(LETTER_PERCENT)
    letters = [p / whole for p in LETTER_PERCENT]
    return F.array(*[F.lit(math.log(p)) for p in (*(0.06 * p for p in letters), *(0.88 * p for p in letters), *[0.003] * 10, 0.015, 0.015)])


def _tested(spans: Column) -> Column:
    """Each string's span, log e-value and the least chance that it has in the battery as a random string."""
    is_hex = lambda s: s["string"].rlike("^([0-9a-f]+|[0-9A-F]+)$")
    encoded = F.transform(spans, lambda s: F.struct(
        s.alias("span"), F.length(s["string"]).alias("n"), F.translate(s["string"], "-_", "+/").alias("plain"),
        F.when(is_hex(s), F.lower(s["string"])).otherwise(F.translate(s["string"], "-_", "+/")).alias("string"),
        F.when(is_hex(s), HEX).when(s["string"].rlike("^[A-Z2-7]+$"), BASE32).otherwise(BASE64).alias("alphabet")))
    place = lambda alphabet, string, i: F.instr(alphabet, F.substring(string, i, F.lit(1))) - 1
    coded = F.transform(encoded, lambda s: F.struct(
        s["span"].alias("span"), s["n"].alias("n"), F.length(s["alphabet"]).alias("k"),
        F.greatest(F.lit(2), F.least(F.length(s["alphabet"]), F.floor(s["n"] / 5).cast("int"))).alias("cells"),
        F.transform(F.sequence(F.lit(1), s["n"]), lambda i: (place(s["alphabet"], s["string"], i) + 0.5) / F.length(s["alphabet"]) - 0.5).alias("values"),
        F.transform(F.sequence(F.lit(1), s["n"]), lambda i: place(F.lit(BASE64), s["plain"], i)).alias("symbols")))
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)
    counted = F.transform(coded, lambda s: F.struct(
        s["span"].alias("span"), s["n"].alias("n"), s["cells"].alias("cells"),
        total(F.transform(F.sequence(F.lit(0), s["cells"] - 1), lambda c: F.pow(F.size(F.filter(
            s["values"], lambda v: F.floor((v + 0.5) * s["cells"]) == c)), F.lit(2)))).alias("squares"),
        F.size(F.filter(s["values"], lambda v: v > 0)).alias("high"),
        total(F.transform(F.sequence(F.lit(1), s["n"] - 1), lambda i: F.when(
            (F.get(s["values"], i) > 0) != (F.get(s["values"], i - 1) > 0), 1.0).otherwise(0.0))).alias("changes"),
        total(F.transform(F.sequence(F.lit(1), s["n"] - 1), lambda i: F.get(s["values"], i) * F.get(s["values"], i - 1))).alias("products"),
        (-s["n"] * F.log(s["k"].cast("double")) - F.greatest(
            total(F.transform(s["symbols"], lambda c: F.get(_log_natural(), c))),
            F.when(F.forall(s["symbols"], lambda c: c.between(52, 61)), -s["n"] * math.log(10)).otherwise(-math.inf))).alias("log_e")))

    def chances(s: Column) -> Column:
        n, free = s["n"].cast("double"), s["cells"] - 1.0
        uneven = s["squares"] * s["cells"] / n - n
        chi = (F.pow(F.greatest(uneven, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        due = 2 * s["high"] * (n - s["high"]) / n
        runs = F.when(due > 1, F.abs(s["changes"] - due) / F.sqrt(due * (due - 1) / (n - 1))).otherwise(F.lit(9.0))
        serial = F.abs(s["products"]) * 12 / F.sqrt(n - 1)
        return F.struct(s["span"].alias("span"), s["log_e"].alias("log_e"),
                        F.least(_above(F.least(chi, F.lit(9.0))), 2 * _above(F.least(runs, F.lit(9.0))), 2 * _above(F.least(serial, F.lit(9.0)))).alias("chance"))

    return F.transform(counted, chances)


def _tested_strings(text: Column) -> Column:
    return _tested(_matches(text, "random", len(BASE_KINDS), STRING, 0, 20))


def least_log_e(docs: DataFrame) -> float:
    """Log e-value from which a string of these texts counts as random.

    If m strings are tested and r of them reach an e-value of m / (r * share), at
    most that share of the r is found falsely, on average.
    """
    counted = docs.select(F.explode(F.transform(_tested_strings(F.coalesce("text", F.lit(""))), lambda s: F.greatest(
        F.lit(0), F.least(F.lit(LAST_STEP), F.floor(s["log_e"] * STEP).cast("int"))))).alias("step")).groupBy("step").count()
    steps = dict(counted.collect())  # a row for each step at most
    total, reached, least = sum(steps.values()), 0, math.inf
    for step in sorted(steps, reverse=True):
        reached += steps[step]
        if step / STEP >= math.log(total / (reached * FALSE_SHARE)):
            least = step / STEP
    return least


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: spans of start, rank of the kind, end, kind and string, in that order.

    Places are code points of the whole ``text``, ends exclusive.  Spans of
    different known kinds may overlap; random strings that overlap a known kind
    are left out.  A null or empty text has none.  Work grows with a text's length,
    but for comparing its random strings with its known ones.  Texts are read twice,
    first for the threshold of random strings.  A column of this name is replaced.
    """
    text, least = F.coalesce("text", F.lit("")), least_log_e(docs)
    known = F.concat(*[_matches(text, kind, rank, *how) for rank, (kind, how) in enumerate(BASE_KINDS.items())])
    random = F.transform(F.filter(_tested_strings(text), lambda s: (s["log_e"] >= least) & (s["chance"] >= BATTERY_LEVEL / 3)), lambda s: s["span"])
    # Access keys and long hexadecimal strings are known wherever they stand; the rest is compared by place.
    inside = "|".join(pattern for kind, (pattern, _, _) in BASE_KINDS.items() if kind != "assign")
    apart = lambda found: F.filter(random, lambda r: ~r["string"].rlike(inside) & ~F.exists(
        found, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return docs.withColumn("secrets", _with(known, lambda found: F.array_sort(F.concat(found, apart(found)))))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch that sorted spans cover replaced by one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when((s["start"] < done["at"]), done["out"])
        .otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(spans_text(known), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))
