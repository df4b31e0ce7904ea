"""Find secrets in texts by known forms and by the entropy of random-looking strings.

Known forms are patterns.  Other candidates are long runs of key characters:
a window of ``WINDOW`` characters slides over each, and its Shannon entropy is
kept up to date from the counts of the characters that enter and leave.  A
candidate whose best window passes its character class's threshold is a secret
unless the allow-list knows its form.  Everything is DataFrame operations;
only texts with a match take part in more than the first scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds in order, with pattern, the group that must be long enough, and that length.
KNOWN_FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Finds every text with a known form or a candidate, and few others. It starts a run of key characters only at
# the run's first character, which halves the time of reading texts without secrets. 32 hexadecimal digits are such a run.
ANY_FORM = (
    r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20}|AKIA[A-Z0-9]{12}|"
    r"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""
)
WINDOW = 20
# Least entropy (bits per character) of a window: hexadecimal strings have 16 different characters, others up to 64.
HEX_BITS, OTHER_BITS = 3.0, 3.6
# Forms of random-looking strings that are no secrets: without a digit or a letter, UUIDs, paths of words, published examples.
ALLOWED = [
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"^/?([a-z0-9_-]{1,16}/)+[a-z0-9_-]{0,16}$",
    r"(?i)example",
]


def _located(texts: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Every match with its place: the lengths of the parts between matches and of the matches add up."""
    found, between = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
    rows = texts.where(F.col("text").rlike(pattern)).select("row", F.posexplode(F.arrays_zip(found.alias("value"), between.alias("gap"))).alias("i", "part"))
    upto = F.sum(F.length("part.gap") + F.coalesce(F.length("part.value"), F.lit(0))).over(Window.partitionBy("row").orderBy("i"))
    located = rows.select("row", F.col("part.value").alias("value"), upto.cast("long").alias("end")).where("value is not null")
    return located.select("row", F.lit(kind).alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end", "value")


def _surprise(count: Column) -> Column:
    """What one more equal character adds to the sum of count * log2(count)."""
    return count * F.log2(count) - F.when(count > 1, (count - 1) * F.log2(count - 1)).otherwise(0.0)


def best_window_entropy(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``bits``: the largest entropy of any window of ``value``, which has ``WINDOW`` characters or more."""
    chars = candidates.select(*keys, F.posexplode(F.split("value", "")).alias("i", "char")).where("char != ''")
    same, line = Window.partitionBy(*keys, "char").orderBy("i"), Window.partitionBy(*keys).orderBy("i")
    entering, leaving = F.count("*").over(same.rangeBetween(1 - WINDOW, 0)), F.count("*").over(same.rangeBetween(0, WINDOW - 1))
    counted = chars.withColumn("enter", _surprise(entering.cast("double"))).withColumn("leave", _surprise(leaving.cast("double")))
    total = F.sum("enter").over(line) - F.coalesce(F.sum("leave").over(line.rowsBetween(Window.unboundedPreceding, -WINDOW)), F.lit(0.0))
    windows = counted.withColumn("bits", F.log2(F.lit(float(WINDOW))) - total / WINDOW).where(F.col("i") >= WINDOW - 1)
    return windows.groupBy(*keys).agg(F.max("bits").alias("bits"))


def _outside(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """The parts of candidates before, between and after known spans that are long enough for a window."""
    places = candidates.select("row", F.col("start").alias("first"), F.col("end").alias("last"))
    touching = places.join(known.select("row", "start", "end"), "row").where("start < last and first < end")
    # Each part ends where a known span starts or, after the last one, where the candidate ends.
    stops = touching.select("row", "first", "start", "end").union(places.select("row", "first", "last", "last"))
    before = Window.partitionBy("row", "first").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    parts = stops.select("row", "first", F.coalesce(F.max("end").over(before), "first").alias("from"), F.col("start").alias("to")).where(F.col("to") - F.col("from") >= WINDOW)
    value = F.substring("value", (F.col("from") - F.col("first") + 1).cast("int"), (F.col("to") - F.col("from")).cast("int"))
    whole = candidates.select("row", "kind", F.col("start").alias("first"), "value")
    return parts.join(whole, ["row", "first"]).select("row", "kind", F.col("from").alias("start"), F.col("to").alias("end"), value.alias("value"))


def find_secrets(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``doc``, and its ``secrets``: an array of (start, rank, kind, end), in order.

    Offsets count code points, ends are exclusive.  Kinds are ``assign``,
    ``access``, ``hex`` and, for what known forms leave of the candidates,
    ``entropy``.  Null and empty texts have no secrets.  Equal rows get equal spans.
    """
    source = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    matched = source.where(F.col("text").rlike(ANY_FORM)).select(F.xxhash64("text").alias("row"), "text").dropDuplicates(["row"]).checkpoint()
    known = None
    for rank, (kind, pattern, group, least) in enumerate(KNOWN_FORMS):
        value = F.regexp_extract("value", pattern, group)
        part = _located(matched, kind, pattern).where(F.length(value) >= least).withColumn("rank", F.lit(rank))
        known = part if known is None else known.unionByName(part)
    known = known.drop("value").checkpoint()

    fresh = _outside(_located(matched, "entropy", CANDIDATE), known).where(~F.col("value").rlike("|".join(f"(?:{x})" for x in ALLOWED)))
    bits = best_window_entropy(fresh, ["row", "start"])
    limit = F.when(F.col("value").rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(OTHER_BITS)
    random = fresh.join(bits, ["row", "start"]).where(F.col("bits") >= limit).drop("value", "bits").withColumn("rank", F.lit(len(KNOWN_FORMS)))
    spans = known.unionByName(random).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("secrets"))
    none = F.array().cast("array<struct<start: bigint, rank: int, kind: string, end: bigint>>")
    # Texts without a match don't take part in the join.
    clean = source.where(~F.coalesce(F.col("text").rlike(ANY_FORM), F.lit(False))).withColumn("secrets", none)
    return clean.select("doc", "secrets").unionByName(
        source.where(F.col("text").rlike(ANY_FORM)).withColumn("row", F.xxhash64("text"))
        .join(spans, "row", "left").select("doc", F.coalesce("secrets", none).alias("secrets"))
    )


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping secrets get one mark."""
    step = lambda done, span: F.when(
        span["start"] >= done["upto"],
        F.struct(F.concat(done["out"], F.substring(text, done["upto"].cast("int") + 1, (span["start"] - done["upto"]).cast("int")), F.lit(mark)).alias("out"), span["end"].alias("upto")),
    ).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["upto"], span["end"]).alias("upto")))
    end = lambda done: F.concat(done["out"], F.substring(text, done["upto"].cast("int") + 1, F.length(text)))
    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(secrets, F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("upto")), step, end))
