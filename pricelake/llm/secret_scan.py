"""Finding secrets in texts: fixed patterns, and character Markov models for the rest.

Three patterns mark secrets that announce themselves. Long unbroken strings that no
pattern covers are scored by two first-order Markov models over characters, one of
random strings and one of identifiers joined from the corpus's frequent words; a string
whose log-likelihood ratio is as high as a random one's is reported as well. Everything
runs as SQL functions.
"""

from __future__ import annotations

import math
from collections import Counter
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.staging import staged

# Kind, pattern, the group whose length counts, and the least length of a secret.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
# The look-behind lets a search skip the inside of every shorter run.
STRINGS = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Only whole runs of 32 digits or more are kept, so shorter ones need not be matched.
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
ADDED_KIND = "random"
CODES = 128
SMOOTHING = 0.5
# A string may score so many standard deviations less than random ones of its length.
DEVIATIONS = 2.33
SEED_STRINGS = 2000
FREQUENT_WORDS = 2000
BASE_64 = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Parts of identifiers, for texts that have few words of their own.
COMMON_WORDS = """
get set is has not new old all any add use for from with the and this that name names user users value values key list
map type types data date time file files path text line lines word count size index id number order price default config
option options test check error message request response server client service session cache table column row query
string array object class function method return result start stop begin end read write open close load save create
update delete remove find search send first last next min max total general international information der die das und
ist nicht mit von ein eine auf les des est une pour que pas dans los las del una por para con como
""".split()

SPAN = "array<struct<start:int,kind:int,stop:int,body:string>>"


def _spans(text: Column, possible: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Code-point spans of all leftmost matches whose ``group`` is long enough.

    ``possible`` is a cheap test that every text with a match passes.
    """
    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("bodies"),
        (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.array().cast("array<string>")).alias("values"),
        F.split(text, pattern, -1).alias("gaps"),
    )

    def place(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(done: Column, i: Column) -> Column:
            body = F.get(parts["bodies"], i)
            begin = done["at"] + F.length(F.get(parts["gaps"], i))
            end = begin + F.length(body)
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("stop"), body.alias("body"))
            long_enough = F.length(F.get(parts["values"], i) if group else body) >= least
            return F.struct(end.alias("at"), F.when(long_enough, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

        return F.when(
            F.size(parts["bodies"]) > 0, F.aggregate(F.sequence(F.lit(0), F.size(parts["bodies"]) - 1), start, step)["spans"]
        ).otherwise(F.array().cast(SPAN))

    return F.when(possible, F.get(F.transform(F.array(found), place), 0)).otherwise(F.array().cast(SPAN))


def _overlaps(spans: Column, one: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < one["stop"]) & (s["stop"] > one["start"]))


def _steps(body: Column) -> Column:
    """Every pair of neighbouring characters as one number."""
    return F.transform(
        F.sequence(F.lit(1), F.length(body) - 1),
        lambda i: F.ascii(body.substr(i, F.lit(1))) * CODES + F.ascii(body.substr(i + 1, F.lit(1))),
    )


def random_samples(spark: SparkSession, count: int = SEED_STRINGS) -> DataFrame:
    """Strings known to be random: digests of the numbers below ``count``, in base 64, in one case too, and base 16."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    body = F.base64(F.unhex(digest))
    styles = F.array(body, digest, F.upper(body), F.lower(body), body)
    return spark.range(count).select(F.get(styles, (F.col("id") % 5).cast("int")).alias("body"), F.lit(True).alias("secret"))


def frequent_words(documents: DataFrame, count: int = FREQUENT_WORDS) -> list[str]:
    """The words of 2 to 12 letters that most texts use, in lower case.

    They are too short to be part of the strings that the models judge.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[\s.,;:!?()\"']+"))
    each = documents.select(F.explode(words).alias("word")).where(F.col("word").rlike("^[a-z]{2,12}$"))
    return [row["word"] for row in each.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count).collect()]


def ordinary_samples(spark: SparkSession, words: list[str], count: int = SEED_STRINGS) -> DataFrame:
    """Strings known to be ordinary: ``words`` joined as names and paths are, numbers, and rules of one character."""
    names = F.split(F.lit(" ".join(words)), " ")

    def draw(n: int, below: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(n)), F.lit(below)).cast("int")

    a, b, c = (F.get(names, draw(n, len(words))) for n in range(3))
    number = F.concat_ws("-", a, 1990 + draw(3, 40), draw(4, 10**9))
    rule = F.repeat(F.substring(F.lit("-=_+/xX0"), draw(5, 8) + 1, F.lit(1)), F.lit(24))
    styles = F.array(
        F.concat(a, b, c), F.concat_ws("_", a, b, c), F.concat_ws("-", a, b, c), F.concat_ws("/", F.initcap(a), F.initcap(b), F.initcap(c)),
        F.upper(F.concat_ws("_", a, b, c)), F.concat(F.initcap(a), F.initcap(b), F.initcap(c)), F.concat(a, F.initcap(b), F.lit("="), c, F.initcap(b)),
        F.concat_ws("/", number, rule),
    )
    return spark.range(count).select(F.get(styles, (F.col("id") % 8).cast("int")).alias("body"), F.lit(False).alias("secret"))


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character pair.

    ``samples`` has ``body`` and ``secret`` (true for random strings). All rows count;
    only the pair counts, at most ``CODES`` squared for each label, reach the driver.
    """
    steps = samples.select("secret", F.explode(_steps(F.col("body"))).alias("step"))
    counts = {True: Counter(), False: Counter()}
    totals = {True: Counter(), False: Counter()}
    for row in steps.groupBy("secret", "step").count().collect():
        counts[row["secret"]][row["step"]] = row["count"]
        totals[row["secret"]][row["step"] // CODES] += row["count"]

    def log_p(label: bool, step: int) -> float:
        return math.log((counts[label][step] + SMOOTHING) / (totals[label][step // CODES] + SMOOTHING * CODES))

    return [log_p(True, step) - log_p(False, step) for step in range(CODES * CODES)]


def random_score(ratio: list[float]) -> tuple[float, float]:
    """Mean and standard deviation of ``ratio`` over the character pairs of random base 64."""
    pairs = [ratio[a * CODES + b] for a in BASE_64 for b in BASE_64]
    return fmean(pairs), pstdev(pairs)


def find_secrets(documents: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """All secrets in every text, as spans of code points (end exclusive).

    Pattern spans are leftmost and do not overlap within a kind. The models add strings
    of 20 or more characters that touch no pattern span and whose summed log-likelihood
    ratio is at most ``deviations`` standard deviations below that of random strings of
    their length. They are trained on ``random_samples`` and ``ordinary_samples``, never
    on the strings they judge, so a secret is found however often it is repeated.
    Returns for every row ``doc_id``, ``base`` and ``added`` (arrays of ``start``,
    ``kind``, ``stop``, ``body``; ``kind`` numbers ``PATTERNS`` and then the added kind).
    A null text counts as empty and has no spans; repeated rows are each reported.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.lower(text)
    possible = {
        "assign": lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("api"),
        "access": text.contains("AKIA"),
        "hex": F.col("has_strings"),
    }
    base = F.concat(*[
        _spans(text, possible[name], LONG_HEX if name == "hex" else pattern, kind, group, least)
        for kind, (name, pattern, group, least) in enumerate(PATTERNS)
    ])
    found = staged(
        documents.select("doc_id", "text", text.rlike(STRINGS).alias("has_strings")).select(
            "doc_id", F.array_sort(base).alias("base"), _spans(text, F.col("has_strings"), STRINGS, len(PATTERNS)).alias("strings")
        ),
        "secret-spans",
    )
    spark = documents.sparkSession
    ratio = train_ratio(random_samples(spark).unionByName(ordinary_samples(spark, COMMON_WORDS + frequent_words(documents))))
    mean, deviation = random_score(ratio)
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratio)), ",").cast("array<double>")

    def is_random(one: Column) -> Column:
        score = F.aggregate(_steps(one["body"]), F.lit(0.0), lambda total, step: total + F.get(table, step))
        steps = F.length(one["body"]) - 1
        return (score >= steps * mean - F.sqrt(steps) * deviation * deviations) & ~_overlaps(F.col("base"), one)

    return found.select("doc_id", "base", F.filter("strings", is_random).alias("added"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in PATTERNS], F.lit(ADDED_KIND))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
