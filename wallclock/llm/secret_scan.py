"""Finds credentials in texts, with DataFrame functions alone.

Three patterns find the secrets that announce themselves. Everything else that looks like a
token is put through a battery of randomness tests, which depend on its inferred encoding:

- chi-squared: are the characters spread evenly over the encoding's alphabet?
- runs: do the alphabet's two halves alternate as often as by chance?
- serial correlation: is a character independent of the one before?

A token that any test finds irregular is no key. For one that passes, the chi-squared value
also gives the chance that an ordinary name of that length looks as even. Short tokens never
get a small chance. From these chances the Benjamini-Hochberg rule derives, over all tokens of
the corpus, how small one must be so that at most FALSE_SHARE of the finds are ordinary names.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallclock.llm.storage import written

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "random")
#: AKIA keys of 20 characters or more, and runs of 24 lower-case hexadecimal digits or more.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
#: Whole runs of 20 token characters or more with both letters and digits.
TOKEN = "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Pattern, alphabet, and the chance that two characters of an ordinary name in it are equal.
ENCODINGS = (
    ("^[0-9a-f]+$", _DIGITS + "abcdef", 0.12),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF", 0.12),
    ("^[0-9A-Z]+$", _DIGITS + _UPPER, 0.07),
    ("^[0-9a-z]+$", _DIGITS + _LOWER, 0.07),
    ("", _UPPER + _LOWER + _DIGITS + "+/", 0.06),
)
#: Standard deviations from chance at which a test finds a token irregular.
IRREGULAR = 3.3
FALSE_SHARE = 0.01

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Where a pattern matches: start, the kind's rank, end, kind and value, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda a, b: F.struct(F.length(a).alias("gap"), b.alias("value")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPAN)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _evenness(token: Column, alphabet: str, alike: float) -> Column:
    """The largest deviation from chance in the three tests, and the chance of an ordinary name."""
    size, n = len(alphabet), F.length(token).cast("double")
    letters = F.split(token, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda sum_, c: sum_ + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    chi = squares * size / n - n
    uneven = (chi - (size - 1)) / (2 * (size - 1)) ** 0.5

    halves = F.translate(token, alphabet + "_-=", "0" * (size // 2) + "1" * (size - size // 2) + "111")
    without = lambda part: F.length(F.replace(halves, F.lit(part), F.lit("")))
    runs = 1 + (n - without("01")) / 2 + (n - without("10")) / 2
    expected = 2 * (n - without("1")) * without("1") / n + 1
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
    uneven_runs = F.abs(runs - expected) / spread

    places = F.transform(letters, lambda c: F.instr(F.lit(alphabet), c) - (size + 1) / 2)
    steps = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: a * b)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    correlated = F.abs(total(steps)) / F.greatest(total(F.transform(places, lambda x: x * x)), F.lit(1.0)) * F.sqrt(n)

    more = n * (size * alike - 1)  # what ordinary names add to the chi-squared value
    below = ((size - 1) + more - chi) / F.sqrt(2 * (size - 1) + 4 * more)
    tail = 0.5 * F.exp(-0.717 * F.abs(below) - 0.416 * below * below)  # of the normal distribution
    return F.struct(F.greatest(uneven, uneven_runs, correlated).alias("deviation"), F.when(below > 0, tail).otherwise(1 - tail).alias("chance"))


def randomness(token: Column) -> Column:
    """deviation and chance of a token, by the first encoding that it fits."""
    cases = [(token.rlike(pattern) if pattern else None, _evenness(token, alphabet, alike)) for pattern, alphabet, alike in ENCODINGS]
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases[:-1]), cases[-1][1])


def largest_chance(tokens: DataFrame) -> float:
    """The Benjamini-Hochberg limit for the column chance: 0 if nothing stands out.

    Chances are counted in steps of a tenth of a power of ten, a few thousand at most.
    """
    step = F.least(F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-300)))), F.lit(3000))
    counts = tokens.groupBy(step.alias("step")).count()
    rank, all_ = F.sum("count").over(Window.orderBy(F.desc("step"))), F.sum("count").over(Window.partitionBy())
    limit = F.pow(F.lit(10.0), -F.col("step") / 10)
    ranked = counts.select(limit.alias("limit"), (rank / all_).alias("share"))
    return ranked.filter(F.col("limit") <= FALSE_SHARE * F.col("share")).agg(F.max("limit")).first()[0] or 0.0


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, rank, end, kind, value) of the secrets in every text of docs.

    Spans are sorted by start, then kind; those of one kind don't overlap. Null and empty texts
    have none. Equal rows are kept apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = {kind: matches(text, pattern, kind) for kind, pattern in PATTERNS.items()}
    known["assign"] = F.filter(known["assign"], lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    found = docs.select("doc_id", F.concat(*known.values()).alias("known"), matches(text, TOKEN, "random").alias("tokens"))
    found = found.withColumn("tests", F.transform("tokens", lambda s: randomness(s["value"])))
    found = written(found, "token-tests")
    regular = found.select(F.explode("tests").alias("test")).filter(F.col("test.deviation") < IRREGULAR).select("test.chance")
    limit = largest_chance(regular)
    passed = F.filter("tokens", lambda s, i: (F.get("tests", i)["deviation"] < IRREGULAR) & (F.get("tests", i)["chance"] <= limit))
    return found.select("doc_id", F.array_sort(F.concat("known", passed)).alias("spans"))
