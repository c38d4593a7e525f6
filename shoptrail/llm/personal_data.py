"""Personal data and secrets in texts, with column functions only.

E-mail addresses, IP addresses, card and phone numbers have a format that a pattern and
a check can settle.  Keys, tokens and passwords do not.  For these, generators propose
every string that could be one, overlaps included, and boosted trees judge each by its
form and by the characters around it.  The trees learn from words such as "token" or
"password" in front of a string, which tell what it is; the words themselves are no
feature, so secrets without them are found too.  All documents are searched for such
words, however rare, and the trees see a sample of those that have one and of the rest.
The threshold is the lowest one at which nearly all that is selected in all held-back
documents has such a word.  The fitted
trees become a column expression, and every document is searched in one pass over its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats and look-behinds keep the search linear on long runs of characters;
# they find the same places as the plain forms.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What may be a secret: long strings without a space, and quoted values.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
QUOTED = r"(?<=[=:]\x20?[\"'])[^\"'\s]{8,}+(?=[\"'])"
CUE = r"(?i)(?:token|key|secret|passw(?:or)?d|pwd|credential)s?[\s=:\"']{1,6}$"
# Where a text has no such place, none of its candidates follows a cue word.
CUED = CUE.removesuffix("$") + r"[^\"'\s]{8}"
AROUND = 24

# Documents to learn from, half of them with a candidate after a cue word.
SAMPLE_DOCS = 6000
TREES, DEPTH = 12, 3
PRECISION = 0.95

Spans = Column  # array<struct<start: long, end: long, found: string>>
NO_SPANS = "array<struct<start:long,end:long,found:string>>"


def spans(text: Column, pattern: str) -> Spans:
    """Leftmost non-overlapping places of a pattern in code points: the texts between
    them, whose lengths add up to the positions, come from splitting by the same pattern."""
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                          F.transform(F.split(text, pattern, -1), F.length).alias("gap"))

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["end"] + piece["gap"].cast("long")
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        place = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("end"), F.concat(so_far["places"], F.array(place)).alias("places"))

    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast(NO_SPANS).alias("places"))
    places = F.aggregate(pieces, start, add, lambda done: done["places"])
    return F.filter(places, lambda place: place["found"].isNotNull())  # after the last gap there is none


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    number = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.forall(F.split(value, r"\."), lambda part: (F.length(number(part)) <= 3)
                    & (F.lpad(number(part), 3, "0") <= "255"))


def _is_card(value: Column) -> Column:
    """16 to 19 digits whose Luhn sum ends in 0."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, k: F.when(k % 2 == 1, F.try_to_number(d, F.lit("9")) * 2)
                          .otherwise(F.try_to_number(d, F.lit("9"))).cast("int"))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0))))
    return F.when(F.length(_digits(value)).between(16, 19), total % 10 == 0).otherwise(False)


def base_spans(text: Column) -> dict[str, Spans]:
    """The kinds of personal data that their format settles."""
    where = lambda sign, found: F.when(text.rlike(sign), found).otherwise(F.array().cast(NO_SPANS))
    return {
        "email": where("@", spans(text, EMAIL)),
        "ip": where(r"[0-9]\.[0-9]", F.filter(spans(text, IP), lambda s: _is_ip(s["found"]))),
        "card": where("[0-9][ -]?[0-9]", F.filter(spans(text, CARD), lambda s: _is_card(s["found"]))),
        "phone": where(r"\+[0-9]", F.filter(spans(text, PHONE), lambda s: F.length(_digits(s["found"])).between(8, 15))),
    }


def candidates(text: Column) -> Spans:
    """Strings that may be secrets; those of the two generators may overlap."""
    return F.concat(spans(text, OPAQUE), F.when(text.rlike("[=:] ?[\"']"), spans(text, QUOTED)).otherwise(
        F.array().cast(NO_SPANS)))


def form(text: Column, span: Column) -> list[Column]:
    """Features of a candidate: its form, and the character on either side."""
    value, size = span["found"], F.length(span["found"])
    without = lambda characters: size - F.length(F.regexp_replace(value, characters, ""))
    before = F.when(span["start"] > 0, F.substring(text, span["start"].cast("int"), F.lit(1))).otherwise("")
    after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(1))
    return [c.cast("double") for c in (
        size, without("[0-9]") / size, without("[A-Z]") / size, without("[aeiouAEIOU]") / size,
        F.length(F.regexp_replace(value, "[0-9]+|[A-Z]+|[a-z]+|[^A-Za-z0-9]+", "x")) / size,
        before.isin("'", '"', "=", ":"), after.isin("'", '"', ";"))]


def _score(node, features: Column) -> Column:
    """A fitted regression tree as a column expression."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction())
    split = node.split()
    return F.when(features[split.featureIndex()] <= split.threshold(), _score(node.leftChild(), features)).otherwise(
        _score(node.rightChild(), features))


def _follows_cue(text: Column, span: Column) -> Column:
    start = span["start"].cast("int")
    return F.substring(text, F.greatest(start - AROUND + 1, F.lit(1)), F.least(start, F.lit(AROUND))).rlike(CUE)


def _judged(text: Column) -> Column:
    """Features of every candidate and whether it follows a cue word."""
    return F.transform(candidates(text), lambda s: F.struct(
        F.array(*form(text, s)).alias("form"), _follows_cue(text, s).cast("double").alias("label")))


def train_secrets(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, precision: float = PRECISION):
    """Boosted trees and their threshold, as a function from features to "is a secret".

    The trees learn from about ``sample_docs`` documents, the threshold comes from all
    held-back ones; None where no cue words are there to learn from."""
    text = F.col("text")
    docs = docs.filter(text.isNotNull()).select(
        "text", (F.xxhash64("text") % 3 == 0).alias("back"), F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)).alias("draw"))
    below = lambda rows: int(min(1.0, sample_docs / 2 / max(rows, 1)) * (1 << 20)) + 1
    learn = docs.filter(~F.col("back"))
    cued = text.rlike(CUED)
    drawn = F.col("draw") < below(learn.count())
    found = (learn.filter(cued | drawn).select("draw", drawn.alias("drawn"), _judged(text).alias("judged"))
             .withColumn("cued", F.exists("judged", lambda c: c["label"] == 1)).filter("cued or drawn")
             .persist(StorageLevel.DISK_ONLY))
    sample = (found.filter(F.when(F.col("cued"), F.col("draw") < below(found.filter("cued").count())).otherwise(F.col("drawn")))
              .select(F.explode("judged").alias("of")).select("of.*"))
    if {r.label for r in sample.select("label").distinct().collect()} != {0.0, 1.0}:
        found.unpersist()
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, featuresCol="x", labelCol="label").fit(
        sample.select(array_to_vector("form").alias("x"), "label"))
    found.unpersist()

    def margin(features: Column) -> Column:
        return reduce(lambda a, b: a + b, (_score(tree._java_obj.rootNode(), features) * float(weight)
                                           for tree, weight in zip(model.trees, model.treeWeights)))

    held_back = docs.filter("back").select(F.explode(_judged(text)).alias("of")).select("of.*")
    steps = (held_back.groupBy(F.round(margin(F.col("form")), 2).alias("at"))
             .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("at")).collect())
    right = total = 0
    threshold = None
    for step in steps:
        right, total = right + step["right"], total + step["all"]
        if right and right >= precision * total:
            threshold = step["at"]
    return None if threshold is None else lambda features: F.round(margin(features), 2) >= threshold


def find_personal_data(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """One row per document: ``doc_id`` and an array of ``start``, ``end`` and ``found`` for
    each of ``email``, ``ip``, ``card``, ``phone`` and ``secret``.

    Positions count code points, the end is exclusive.  A secret never overlaps one of
    the other kinds, and of overlapping secrets the longest stays.  Null texts count as
    empty; rows repeated in the table are searched one by one.
    """
    is_secret = train_secrets(docs, sample_docs)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = found.select("doc_id", "text", *(s.alias(kind) for kind, s in base_spans(F.col("text")).items()))
    secrets = F.array().cast(NO_SPANS)
    if is_secret is not None:
        text = F.col("text")
        overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
        settled = F.concat("email", "ip", "card", "phone")
        secrets = F.filter(candidates(text), lambda s: is_secret(F.array(*form(text, s)))
                           & ~F.exists(settled, lambda other: overlap(s, other)))
    found = found.withColumn("secret", secrets).drop("text")
    longer = lambda a, b: (a["end"] - a["start"] > b["end"] - b["start"]) | (
        (a["end"] - a["start"] == b["end"] - b["start"]) & (a["start"] < b["start"]))
    return found.withColumn("secret", F.array_sort(F.array_distinct(F.filter("secret", lambda s: ~F.exists(
        "secret", lambda other: (s["start"] < other["end"]) & (other["start"] < s["end"]) & longer(other, s))))))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """``find_personal_data`` as one flat row per document: counts by kind, a digest of the
    settled kinds (``base_sha256``) and all places in ``spans`` as kind:start:end."""
    found = find_personal_data(docs)
    base = ["email", "ip", "card", "phone"]
    place = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    listed = lambda kinds: F.array_join(F.concat(*map(place, kinds)), ",")
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed([*base, "secret"]).alias("spans"))
