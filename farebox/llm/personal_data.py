"""Personal data: wide candidate patterns, boosted trees and calibrated thresholds.

Strict patterns with their checks (octets, Luhn, digit counts) give the certain spans. Wide
patterns propose further, overlapping spans: numbers with odd separators or no country prefix,
mail addresses spelled with "at" and "dot" or with non-ASCII letters. Boosted trees score the
proposals by format and context. Their examples come from the corpus itself: certain spans and
respellings of them against proposals that fail the checks of every kind or clearly stand for something
else. Proposals that might be real teach nothing; the trees decide on them. Per kind, a threshold calibrated on
rows the trees never saw selects what is added; certain spans always stay.

Everything is a column expression. The trained trees are compiled into one as well, so scoring
and redaction are a projection of the scan, without a shuffle.

Defined cases: a null text counts as empty. Without enough examples of both classes nothing is
added to the certain spans. Dates, numbers that are part of a word or an amount, and a plain "at" before
a host name, as in "look at example.com", are never added. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import saved
from farebox.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep every pattern linear on long runs of one character;
# they match the same spans as their plain forms.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![^\s<(,;:])[^\s@<(,;:]++(?:@| ?[(\[]at[)\]] ?| at )[^\s@.]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[^\s@.,;>)]++)++",
    "number": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9])++",
}
NEEDS = {"email": "@| at |[(\\[]at[)\\]]", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "number": "[0-9]"}
CONTEXT = 24
"""Characters before a span that its features look at."""

FEATURES = ("digits", "length", "plus", "parens", "dots", "spaces", "dashes", "luhn", "octets", "at", "spelled_at",
            "glued_before", "glued_after", "quoted", "keyword", "groups")


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * 2
        return F.when(i % 2 == 1, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(d.cast("int"))

    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), value)
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def _small_octets(s: Column) -> Column:
    return s.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$")


def _passes(kind: str, s: Column) -> Column:
    n = F.length(_digits(s))
    return {"email": lambda: F.lit(True), "ip": lambda: _small_octets(s),
            "card": lambda: n.between(14, 19) & luhn(_digits(s)), "phone": lambda: n.between(10, 15)}[kind]()


def _matches(text: Column, pattern: str, needs: str) -> tuple[Column, Column]:
    """The matches of a pattern and the pieces between them."""
    present = text.rlike(needs)
    return (F.when(present, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")),
            F.when(present, F.split(text, pattern, -1)).otherwise(F.array(text)))


def _placed(kind: str, name: str) -> Column:
    """Structs (kind, start, end, hit, before, after) from a pattern's matches and the pieces around them."""
    hits, pieces = F.col(f"{name}_hits"), F.col(f"{name}_gaps")
    steps = F.zip_with(hits, F.slice(pieces, 1, F.size(hits)), lambda h, p: F.length(h) + F.length(p))
    ends = F.aggregate(steps, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    # Zipping evaluates each array once; naming them inside the lambda would do so per match.
    each = F.slice(F.arrays_zip(hits, pieces, F.slice(pieces, 2, F.size(hits)), F.slice(ends, 2, F.size(hits))), 1, F.size(hits))

    def place(m: Column) -> Column:
        hit, end = m[f"{name}_hits"], m["3"]
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit"),
                        F.right(m[f"{name}_gaps"], F.lit(CONTEXT)).alias("before"), F.left(m["2"], F.lit(2)).alias("after"))

    return F.when(F.size(hits) == 0, F.array().cast(
        "array<struct<kind:string,start:int,end:int,hit:string,before:string,after:string>>")).otherwise(F.transform(each, place))


def candidates(docs: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """``keep`` columns with ``certain`` and ``proposed`` arrays of placed spans, in one scan.

    A proposal that touches a certain span is that span in another outline and is left out.
    """
    patterns = [(k, k, p) for k, p in STRICT.items()] + [(f"wide_{k}", k, p) for k, p in WIDE.items()]
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(*keep, *[c.alias(f"{name}_{part}") for name, kind, p in patterns
                                 for part, c in zip(("hits", "gaps"), _matches(body, p, NEEDS[kind]))])
    placed = found.select(*[F.col(f"`{c}`") for c in found.columns[:len(keep)]],
                          *[_placed(kind, name).alias(name) for name, kind, p in patterns])

    def passing(kind: str) -> Column:
        return F.filter(kind, lambda s: _passes(kind, s["hit"]))

    certain = F.concat(*map(passing, KINDS))
    sure = placed.select(*[F.col(f"`{c}`") for c in found.columns[:len(keep)]], certain.alias("certain"),
                         F.concat("wide_email", "wide_number").alias("proposed"))
    free = F.filter("proposed", lambda p: ~F.exists("certain", lambda c: (c["start"] < p["end"]) & (p["start"] < c["end"])))
    return sure.withColumn("proposed", F.filter(free, lambda p: (p["kind"] == "email") | F.length(_digits(p["hit"])).between(7, 19)))


def _kind_of(span: Column) -> Column:
    """The kind a proposed span would be, by its format."""
    hit = span["hit"]
    return (F.when(span["kind"] != "number", span["kind"]).when(hit.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "ip")
            .when(F.length(_digits(hit)) >= 14, "card").otherwise("phone"))


def _something_else(s: Column) -> Column:
    """Whether a proposed span clearly stands for something else than personal data."""
    hit, before, after = s["hit"], s["before"], s["after"]
    dated = hit.rlike(r"^\(?(?:(?:19|20)[0-9]{2}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")
    part = before.rlike(r"[\p{L}\p{N}_#$€£][.,-]?$") | after.rlike(r"^(?:[\p{L}\p{N}_%$€£]|,[0-9])") | hit.rlike(r"^[0-9]+\.[0-9]+$")
    return F.when(s["kind"] == "email", hit.contains(" at ") & ~hit.contains("dot")).otherwise(dated | part)


def _fails_all(s: Column) -> Column:
    """Whether a proposed span fails the checks of every kind."""
    hit = s["hit"]
    mail = F.regexp_replace(F.regexp_replace(hit, r" ?[(\[]at[)\]] ?| at ", "@"), r" ?[(\[]dot[)\]] ?| dot ", ".")
    return F.when(s["kind"] == "email", ~mail.rlike(r"^[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}$")).otherwise(
        ~(_passes("phone", hit) | _passes("card", hit) | _passes("ip", hit)))


def features(hit: Column, before: Column, after: Column) -> list[Column]:
    """Format and context of a span as numbers, in the order of ``FEATURES``."""
    def count(chars: str) -> Column:
        return F.length(hit) - F.length(F.regexp_replace(hit, chars, ""))

    digits = _digits(hit)
    named = before.rlike(r"(?i)(?:tel|phone|call|fax|mail|contact|card|visa|address|\bip)\W*$")
    values = [F.length(digits), F.length(hit), hit.startswith("+"), count(r"[()\[\]]"), count(r"\."), count(" "), count("-"),
              luhn(digits), _small_octets(hit), hit.contains("@"), hit.rlike(r" at |[(\[]at[)\]]"),
              before.rlike(r"[\p{L}\p{N}_]$"), after.rlike(r"^[\p{L}\p{N}_]"), before.rlike("[\"'=:]$"), named,
              F.size(F.split(hit, "[^0-9]+", -1))]
    return [v.cast("double") for v in values]


def _tree(node, inputs: Column) -> Column:
    """A trained regression tree as nested conditions over an array of features."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(inputs[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), inputs)).otherwise(
        _tree(node.rightChild(), inputs))


@dataclass
class Detector:
    """Trained trees with a threshold per kind; without trees only certain spans are reported."""

    trees: list = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, inputs: Column) -> Column:
        total = sum((_tree(t._java_obj.rootNode(), inputs) * float(w) for t, w in self.trees), F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(total * -2.0))

    def spans(self) -> Column:
        """Selected (start, kind, end) structs in order, from the columns of :func:`candidates`."""
        def brief(s: Column, kind: Column) -> Column:
            order = F.coalesce(*[F.when(kind == k, F.lit(i)) for i, k in enumerate(KINDS)])
            return F.struct(s["start"].alias("start"), order.alias("rank"), s["end"].alias("end"), kind.alias("kind"))

        sure = F.transform("certain", lambda s: brief(s, s["kind"]))
        if not self.thresholds:
            return F.array_sort(sure)

        def selected(s: Column) -> Column:
            least = F.coalesce(*[F.when(s["kind"] == k, F.lit(t)) for k, t in self.thresholds.items()], F.lit(2.0))
            return self.score(s["inputs"]) >= least

        measured = F.transform(F.filter("proposed", lambda s: ~_something_else(s)), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), _kind_of(s).alias("kind"),
            F.array(*features(s["hit"], s["before"], s["after"])).alias("inputs")))
        return F.array_sort(F.concat(sure, F.transform(F.filter(measured, selected), lambda s: brief(s, s["kind"]))))


def _examples(found: DataFrame) -> DataFrame:
    """Labelled spans: certain ones and respellings of them (1), proposals that cannot be personal data (0)."""
    def flat(column: str, label: int) -> DataFrame:
        spans = found.select(F.explode(column).alias("s"))
        if not label:
            spans = spans.where(_fails_all(F.col("s")) | _something_else(F.col("s")))
        return spans.select(_kind_of(F.col("s")).alias("kind"), "s.hit", "s.before", "s.after", F.lit(label).alias("label"),
                            F.xxhash64("s.hit", "s.before").alias("order"))

    yes = flat("certain", 1)
    spelled = F.when(F.col("order") % 2 == 0, F.regexp_replace("hit", "@", " [at] ")).otherwise(
        F.regexp_replace(F.regexp_replace("hit", "@", " at "), r"\.(?=[A-Za-z0-9-]+$)", " dot "))
    national = F.regexp_replace("hit", r"^\+[0-9]{1,3}[\x20.-]+", "")
    respelled = yes.where((F.col("kind") == "email") | (F.col("kind") == "phone") & (national != F.col("hit"))).withColumn(
        "hit", F.when(F.col("kind") == "email", spelled).otherwise(national))
    return yes.unionByName(respelled).unionByName(flat("proposed", 0))


def train(found: DataFrame, trees: int = 8, depth: int = 4, precision: float = 0.98) -> Detector:
    """Fit the trees on the columns of :func:`candidates` and calibrate a threshold per kind.

    Every example counts; those with equal features are one weighted row. A quarter of them, by hash, is held
    out; a kind's threshold is the lowest score from which held-out precision is at least ``precision``.
    """
    rows = saved(_examples(found).select(
        "kind", F.col("label").cast("double").alias("label"), F.array(*features(F.col("hit"), F.col("before"), F.col("after"))).alias("inputs"),
        (F.pmod("order", F.lit(4)) == 0).alias("held_out")).groupBy("kind", "label", "inputs", "held_out").agg(
            F.count(F.lit(1)).cast("double").alias("weight")), "personal-data")
    sizes = {r[0]: r[1] for r in rows.where("not held_out").groupBy("label").agg(F.sum("weight")).collect()}
    if min(sizes.get(0.0, 0), sizes.get(1.0, 0)) < 20:
        return Detector()
    fit = rows.where("not held_out").select("label", "weight", array_to_vector("inputs").alias("features"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, cacheNodeIds=False, weightCol="weight").fit(fit)
    detector = Detector(list(zip(model.trees, model.treeWeights)))
    bins = (rows.where("held_out").groupBy("kind", F.floor(detector.score(F.col("inputs")) * 100).alias("bin"))
            .agg(F.sum(F.col("label") * F.col("weight")).alias("yes"), F.sum("weight").alias("n")).collect())
    for kind in KINDS:
        yes = n = 0
        for row in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["bin"]):
            yes, n = yes + row["yes"], n + row["n"]
            if n >= 20 and yes >= precision * n and row["bin"] >= 50:
                detector.thresholds[kind] = row["bin"] / 100
    return detector


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of certain spans per kind, the hash of their list, and the list of all selected spans."""
    found = saved(candidates(docs, text, [F.col(key).alias("doc_key")]), "personal-data")
    detector = train(found)

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("doc_key").alias(key), *map(count, KINDS), F.sha2(_listed(Detector().spans()), 256).alias("base_sha256"),
                        _listed(detector.spans()).alias("spans"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every selected span of ``text`` replaced by its kind in brackets.

    Overlapping spans are replaced once, by the kind of the first. A null text stays null.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    body = names[docs.columns.index(text)]
    keep = [F.col(n) for n in names]
    detector = train(saved(candidates(plain, body, [F.lit(0).alias("unused")]), "personal-data"))
    found = candidates(plain, body, keep).select(*keep, detector.spans().alias("spans"))

    def step(done: Column, s: Column) -> Column:
        """Text so far and how far the original is used up."""
        start, end = F.greatest(s["start"], done["at"]), F.greatest(s["end"], done["at"])
        new = F.concat(done["out"], F.array(F.substring(F.col(body), done["at"] + 1, start - done["at"]),
                                            F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")))
        return F.struct(new.alias("out"), end.alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate("spans", start, step, lambda d: F.concat(
        F.array_join(d["out"], ""), F.substring(F.col(body), d["at"] + 1, F.length(F.col(body)))))
    return found.withColumn(body, F.when(F.size("spans") == 0, F.col(body)).otherwise(clean)).select(*keep).toDF(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return span_report(read_table(spark, folder, "documents", ["doc_id", "text"]))
