"""Personal data: spans of checked formats, and looser candidates chosen by boosted trees."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers keep the patterns linear and free of recursion on long texts; they match the same strings.
_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Any longer number, however grouped, and any name at a host.
_CANDIDATES = {"number": r"[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)*+", "handle": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"}
_CONTEXT = r"(?i)(phone|call|tel|fax|mobile|contact|mail|card|visa|account|address|server|host)"
MIN_PRECISION = 0.95


#: Matches that are placed, or compared with others, together. Arrays grow by copying, so long ones are built from short ones.
CHUNK = 256


def _chunks(items: Column) -> Column:
    """An array's items in arrays of CHUNK. The array is bound to a name, or it would be made anew for each of them."""
    starts = lambda bound: F.sequence(F.lit(1), F.greatest(F.size(bound), F.lit(1)), F.lit(CHUNK))
    return F.flatten(F.transform(F.array(items), lambda bound: F.transform(starts(bound), lambda start: F.slice(bound, start, CHUNK))))


def spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: value, the text before and after it, start and end in code points, end exclusive.

    Matches and the text between them alternate, so adding up their lengths gives the positions: first within
    chunks of matches, then from chunk to chunk.
    """
    span = "array<struct<value:string,before:string,after:string,start:int,end:int>>"
    parts = F.transform(F.array(F.split(text, pattern, -1)), lambda gaps: F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next")))[0]

    def step(state: Column, part: Column) -> Column:
        start = state["position"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        return F.when(part["match"].isNull(), state).otherwise(F.struct(end.alias("position"), F.concat(
            state["found"], F.array(F.struct(part["match"].alias("value"), F.right(part["gap"], F.lit(20)).alias("before"), F.left(part["next"], F.lit(1)).alias("after"),
                                               start.alias("start"), end.alias("end")))).alias("found")))

    def add(state: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["found"], lambda s: F.struct(
            *(s[c].alias(c) for c in ("value", "before", "after")), (state["position"] + s["start"]).alias("start"), (state["position"] + s["end"]).alias("end")))
        return F.struct((state["position"] + chunk["position"]).alias("position"), F.concat(state["found"], F.array(moved)).alias("found"))

    def total(items: Column, kind: str, function, finish=None) -> Column:
        kind = f"struct<position:int,found:{kind}>"
        none = F.struct(F.lit(0).alias("position"), F.array().alias("found")).cast(kind)
        return F.aggregate(items, none, lambda state, item: function(state, item).cast(kind), *([finish] if finish else []))

    placed = F.transform(_chunks(parts), lambda chunk: total(chunk, span, step))
    return total(placed, f"array<{span}>", add, lambda state: F.flatten(state["found"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.lpad(F.ltrim(part, F.lit("0")), 3, "0") <= "255") & ~value.rlike("[1-9][0-9]{3}")
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _features(span: Column) -> Column:
    """Format of a candidate and what stands around it."""
    value, before, after = span["value"], span["before"], span["after"]
    count = lambda pattern: F.char_length(value) - F.char_length(F.regexp_replace(value, pattern, ""))
    return F.array(*(feature.cast("double") for feature in (
        count("[0-9]"), F.char_length(value), count("[ -]"), count(r"\."), count("[()]"), value.startswith("+"), value.contains("@"),
        before.rlike("[A-Za-z0-9]$"), after.rlike("[A-Za-z0-9]"), before.rlike(r"[=:]\s*[\"']?$"), before.rlike(_CONTEXT))))


def _named(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _tree(lines: list[str], features: Column) -> Column:
    """A regression tree, as its model describes it, as a column. Takes its lines off the front."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split()[-1]))
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree(lines, features)
    lines.pop(0)  # the matching Else
    return F.when(features[int(feature)] <= float(threshold), below).otherwise(_tree(lines, features))


def _probability(model: GBTClassificationModel, features: Column) -> Column:
    """The model's probability as a plain expression, so that spans are scored where they lie in their row."""
    margin = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights):
        margin = margin + weight * _tree(tree.toDebugString.strip().splitlines()[1:], features)
    return 1 / (1 + F.exp(-2 * margin))


def _fit(candidates: DataFrame, min_precision: float) -> tuple[GBTClassificationModel, float] | None:
    """Trees fitted on half of the candidates (features, label, rows), and the lowest threshold that is precise on the others."""
    if candidates.select("fitting", "label").distinct().count() < 4:
        return None  # one class only: nothing to tell apart
    fitting = candidates.where("fitting").select(array_to_vector("features").alias("features"), "label", F.col("rows").cast("double").alias("rows"))
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1, weightCol="rows").fit(fitting)
    score = F.floor(_probability(model, F.col("features")) * 100)
    steps = candidates.where("NOT fitting").groupBy(score.alias("score")).agg(F.sum(F.col("label") * F.col("rows")), F.sum("rows")).orderBy(F.desc("score")).collect()
    threshold, right, total = None, 0, 0
    for score, positive, n in steps:  # at most 101 rows
        right, total = right + positive, total + n
        if right >= min_precision * total:
            threshold = score / 100
    return None if threshold is None else (model, threshold)


def _examples(rows: DataFrame) -> DataFrame:
    """All candidates (version, loose) as features, label, fitting and rows: those that look alike are one row with their number."""
    candidate = F.explode(F.transform("loose", lambda s: F.struct(
        s["start"].alias("start"), s["features"].alias("features"), s["known"].cast("int").alias("label"))))
    fitting = F.pmod(F.xxhash64("version", "s.start"), F.lit(2)) == 0
    return rows.select("version", candidate.alias("s")).groupBy("s.features", "s.label", fitting.alias("fitting")).agg(F.count("*").alias("rows"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_precision: float = MIN_PRECISION) -> DataFrame:
    """One row per document: ``id_col``, checked and selected, arrays of (kind, start, end) in code points.

    checked holds e-mail addresses, IPv4 addresses (parts up to 255), card numbers (13 to 19 digits that pass the
    Luhn check) and international phone numbers (9 to 15 digits), by kind and then by start.

    selected adds candidates that overlap none of these: any number of seven or more digits, and names at a
    host. Boosted trees judge them by format and context. They learn from half of the table's own candidates,
    told by hash, which of them are spans of a checked format; the other half set the threshold, the lowest at
    which ``min_precision`` of what is chosen is right. Without examples of both kinds nothing is added.

    Null and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    needs = {"email": text.contains("@"), "handle": text.contains("@"), "phone": text.contains("+")}
    struct = "array<struct<value:string,before:string,after:string,start:int,end:int>>"
    found = {kind: F.when(needs.get(kind, text.rlike("[0-9]")), spans(text, pattern)).otherwise(F.array().cast(struct))
             for kind, pattern in (_PATTERNS | _CANDIDATES).items()}

    def of_kind(kind: str) -> Column:
        return F.transform(F.filter(found[kind], lambda s: _valid(kind, s["value"])), lambda s: _named(kind, s))

    def candidates(kind: str) -> Column:
        long_enough = F.filter(found[kind], lambda s: (F.char_length(_digits(s["value"])) >= 7) | s["value"].contains("@"))
        return F.transform(long_enough, lambda s: _named(kind, s).withField("features", _features(s)))

    checked, loose = F.concat(*map(of_kind, KINDS)), F.concat(*map(candidates, _CANDIDATES))
    touches = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def compared(chunk: Column) -> Column:
        """Candidates that follow each other, each with whether it overlaps a checked span; only spans near them are tried."""
        around = F.struct(F.array_min(F.transform(chunk, lambda s: s["start"])).alias("start"), F.array_max(F.transform(chunk, lambda s: s["end"])).alias("end"))
        near = F.filter("checked", lambda c: touches(c, around))
        return F.flatten(F.transform(F.array(near), lambda close: F.transform(chunk, lambda s: s.withField("known", F.exists(close, lambda c: touches(c, s))))))

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), checked.alias("checked"), loose.alias("loose"))
    rows = stored(rows.withColumn("loose", F.flatten(F.transform(_chunks(F.col("loose")), compared))), "spans")
    fitted = _fit(stored(_examples(rows), "span-candidates"), min_precision)
    chosen = F.filter("loose", lambda s: ~s["known"] & (_probability(fitted[0], s["features"]) >= fitted[1])) if fitted else F.slice("loose", 1, 0)
    selected = F.array_sort(F.transform(chosen, lambda s: s.dropFields("features", "known")))
    return rows.select(F.col("id").alias(id_col), "checked", selected.alias("selected"))
