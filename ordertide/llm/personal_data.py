"""Personal data in whole texts: strict formats, plus spans that weak labelers and a trained classifier agree on.

Strict spans follow fixed formats and are always reported.  The formats are
greedy, though: a phone number followed by a card number reads as one
overlong run and fails its check.  So common notations are searched as well, and
three labelers vote on every span: its format and check digits, lists of known
prefixes and endings, and the words around it.  Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is for each kind and
how likely each pattern is personal data.  With those likelihoods as labels, a
logistic classifier over votes and shape learns to decide, and adds the spans it
accepts.  All texts are read by Spark functions; the estimates work on one row
per pattern, of which there are a few hundred at most.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import Workspace

KINDS = ("email", "ip", "card", "phone")
# Possessive forms of the strict formats.  \G lets a match start where the last one ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Common notations, in the order in which they are tried: a card in groups, a phone number, an address spelt out.
NOTATIONS = (r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{4}(?![0-9])"
             r"|(?<![0-9])3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9])"
             r"|(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
             r"|[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}){1,8}")
# Public lists: frequent top-level domains, leading digits of card issuers.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "it", "nl", "uk", "eu", "ch", "at", "ca", "au")
CARD_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
# Words near a span that speak for it, in the corpus's languages.
CUES = {
    "email": r"(?i)mail|contact|correo|kontakt|écri", "ip": r"(?i)\bip\b|host|server|login|address|adresse",
    "card": r"(?i)card|visa|master|payment|karte|carte|tarjeta", "phone": r"(?i)phone|call|tel\b|fax|mobile|anruf|llam|appel",
}
CONTEXT = 30
PAGE = 1000
SPAN = "array<struct<begin:int,end:int,found:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _checked(kind: str, found: Column) -> Column:
    """Whether a match of the strict format passes the kind's check."""
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(found)).between(16, 19) & _luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """``items`` cut into about as many chunks as a chunk has items, so that no step needs to touch all of them."""
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: i * size < F.size(items))
    return F.when(F.size(items) == 0, F.array()).otherwise(F.transform(starts, lambda i: F.slice(items, i * size + 1, size)))


def _running(lengths: Column, start: Column) -> Column:
    """``start`` plus the sum of all ``lengths`` up to each one, itself included."""
    none = F.struct(start.alias("at"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(lengths, none, lambda s, n: F.struct(
        (s["at"] + n).alias("at"), F.concat(s["ends"], F.array(s["at"] + n)).alias("ends")), lambda s: s["ends"])


def _located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its place in code points, from the lengths of matches and of what lies between."""
    def place(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        return _let(F.zip_with(between, found, lambda gap, match: F.length(gap) + F.length(match)), lambda lengths: _let(
            _chunks(lengths), lambda chunks: _let(_running(F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, n: a + n)), F.lit(0)),
                lambda totals: F.zip_with(found, F.flatten(F.transform(chunks, lambda c, i: _running(
                    c, F.when(i == 0, 0).otherwise(F.get(totals, i - 1))))),
                    lambda match, end: F.struct((end - F.length(match)).alias("begin"), end.alias("end"), match.alias("found"))))))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(place(found)))


def _apart(spans: Column, base: Column) -> Column:
    """Those of ``spans`` that overlap none of ``base``; whole chunks of ``base`` are ruled out by their bounds."""
    overlap = lambda a, b: (b["begin"] < a["end"]) & (a["begin"] < b["end"])
    bounds = lambda chunk: F.struct(F.array_min(F.transform(chunk, lambda b: b["begin"])).alias("begin"),
                                    F.array_max(F.transform(chunk, lambda b: b["end"])).alias("end"), chunk.alias("spans"))
    return _let(F.transform(_chunks(base), bounds), lambda chunks: F.filter(spans, lambda s: ~F.exists(
        chunks, lambda c: overlap(s, c) & F.exists(c["spans"], lambda b: overlap(s, b)))))


def _spans(text: Column) -> Column:
    """Strict and further spans of a text, with the votes of the labelers and their shape."""
    def of_kind(kind: str) -> Column:
        sound = F.filter(_located(text, STRICT[kind]), lambda s: _checked(kind, s["found"]))
        return F.transform(sound, lambda s: F.struct(F.lit(kind).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"),
                                                     s["found"].alias("found"), F.lit(True).alias("strict")))

    def further(base: Column) -> Column:
        apart = _apart(_located(text, NOTATIONS), base)
        kind = lambda s: (F.when(s["found"].rlike("[A-Za-z]"), "email").when(F.length(_digits(s["found"])) >= 15, "card")
                          .otherwise("phone"))
        return F.concat(base, F.transform(apart, lambda s: F.struct(
            kind(s).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"), s["found"].alias("found"),
            F.lit(False).alias("strict"))))

    every = _let(F.concat(*map(of_kind, KINDS)), further)

    def part(pages: Column, begin: Column, length: Column) -> Column:
        """``length`` (at most a page) code points of the text from ``begin`` on, without counting from the text's start."""
        page = F.floor(begin / PAGE).cast("int")
        return F.substring(F.concat(F.get(pages, page), F.coalesce(F.get(pages, page + 1), F.lit(""))), begin % PAGE + 1, length)

    def judged(pages: Column, s: Column) -> Column:
        kind, digits = s["kind"], _digits(s["found"])
        before = F.greatest(s["begin"] - CONTEXT, F.lit(0))
        near = F.concat(part(pages, before, s["begin"] - before), F.lit("\n"),
                        F.coalesce(part(pages, s["end"], F.lit(CONTEXT)), F.lit("")))
        cue = reduce(lambda rest, k: F.when(kind == k, near.rlike(CUES[k])).otherwise(rest), KINDS, F.lit(False))
        format_vote = F.when(kind == "card", F.when(_luhn(digits), 1).otherwise(-1)).when(
            s["strict"] | s["found"].startswith("+"), 1).otherwise(0)
        list_vote = (F.when(kind == "email", F.when(F.lower(F.regexp_extract(s["found"], "([A-Za-z0-9-]+)[^A-Za-z0-9-]*$", 1)).isin(
                        *DOMAIN_ENDINGS), 1).otherwise(-1))
                     .when(kind == "card", F.when(digits.rlike(CARD_ISSUERS), 1).otherwise(-1))
                     .when(kind == "ip", F.when(s["found"].rlike(r"^(0|255)\."), -1).otherwise(1))
                     .otherwise(F.when(digits.rlike("^0{3}|(.)\\1{6}"), -1).otherwise(1)))
        return F.struct(kind.alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"), s["strict"].alias("strict"),
                        format_vote.alias("format_vote"), list_vote.alias("list_vote"), F.when(cue, 1).otherwise(0).alias("context_vote"),
                        s["found"].rlike(r"[\x20().-]").alias("grouped"))

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    return _let(pages, lambda pages: F.transform(every, lambda s: judged(pages, s)))


VOTES = ("format_vote", "list_vote", "context_vote")
SHAPE = ("kind", *VOTES, "grouped")


def _likelihoods(patterns: list, rounds: int = 30) -> np.ndarray:
    """How likely each vote pattern is personal data: two-class expectation-maximisation, per kind.

    Labelers start out better than chance, and counts are smoothed, so that a kind
    whose votes never differ keeps that belief.
    """
    likely = np.empty(len(patterns))
    for kind in {p["kind"] for p in patterns}:
        at = [i for i, p in enumerate(patterns) if p["kind"] == kind]
        votes = np.array([[patterns[i][v] + 1 for v in VOTES] for i in at])
        counts = np.array([patterns[i]["n"] for i in at], dtype=float)
        belief = 1 / (1 + np.exp(-1.5 * (votes - 1).sum(axis=1)))
        for _ in range(rounds):
            scores = []
            for share, lean in ((belief, (1, 4, 8)), (1 - belief, (8, 4, 1))):
                weight = counts * share
                table = np.array([np.bincount(v, weights=weight, minlength=3) + lean for v in votes.T])
                table /= table.sum(axis=1, keepdims=True)
                scores.append(np.log(weight.sum() + 1) + np.log(table[np.arange(len(VOTES)), votes]).sum(axis=1))
            belief = 1 / (1 + np.exp(scores[1] - scores[0]))
        likely[at] = belief
    return likely


def _features(pattern) -> dict[str, float]:
    return {"bias": 1.0, f"kind={pattern['kind']}": 1.0, "grouped": float(pattern["grouped"]), **{v: float(pattern[v]) for v in VOTES}}


def _train(patterns: list) -> dict[str, float]:
    """Weights of a logistic classifier fitted to the likelihoods, each pattern weighted by its count."""
    named = [_features(p) for p in patterns]
    names = sorted({n for f in named for n in f})
    x = np.array([[f.get(n, 0.0) for n in names] for f in named]).reshape(len(named), len(names))
    counts = np.array([p["n"] for p in patterns], dtype=float)
    counts /= max(counts.sum(), 1.0) / len(patterns) if patterns else 1.0
    target, weights = _likelihoods(patterns), np.zeros(len(names))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (counts * (target - p)) - 0.01 * weights
        weights += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + 0.01 * np.eye(len(names)), slope)
    return dict(zip(names, weights.tolist()))


def find_personal_data(docs: DataFrame, text: str = "text", keep_text: bool = True, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``spans``: an array of ``(kind, begin, end, strict)``, by kind as in ``KINDS``, then by place.

    Places are code points, the end exclusive.  ``strict`` marks spans of the fixed
    formats, which are all kept; others reach ``threshold`` and overlap none of
    them.  Null and empty texts have no spans.  A column named ``spans`` is replaced.
    """
    work = Workspace(docs.sparkSession, "personal_data")
    docs = docs.drop("spans")
    hinted = F.when(F.col(text).rlike(r"[0-9@\[(]"), _spans(F.col(text)))
    marked = docs.withColumn("spans", hinted)
    marked = work.save(marked if keep_text else marked.drop(text), "marked")
    patterns = marked.select(F.explode("spans").alias("s")).groupBy(*(F.col(f"s.{c}").alias(c) for c in SHAPE)).agg(
        F.count(F.lit(1)).alias("n")).collect()
    weights = _train(patterns)

    def accepted(s: Column) -> Column:
        score = F.lit(weights.get("bias", 0.0)) + F.lit(weights.get("grouped", 0.0)) * s["grouped"].cast("int")
        for vote in VOTES:
            score = score + F.lit(weights.get(vote, 0.0)) * s[vote]
        for kind in KINDS:
            score = score + F.when(s["kind"] == kind, weights.get(f"kind={kind}", 0.0)).otherwise(0.0)
        return s["strict"] | (score >= float(np.log(threshold / (1 - threshold))))

    rank = lambda s: F.array_position(F.lit(list(KINDS)), s["kind"]).cast("int")
    ordered = F.array_sort(F.transform(F.filter("spans", accepted), lambda s: F.struct(
        rank(s).alias("rank"), s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"), s["strict"].alias("strict"))))
    plain = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"),
                                                    s["strict"].alias("strict")))
    return marked.withColumn("spans", F.coalesce(plain, F.array().cast("array<struct<kind:string,begin:int,end:int,strict:boolean>>")))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the ``spans`` of each text by their kind, as in ``<EMAIL>``; overlapping spans give one mark."""
    body = F.col(text)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        piece = F.array(F.substring(body, state["at"] + 1, s["begin"] - state["at"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["begin"] >= state["at"], F.concat(state["parts"], piece)).otherwise(state["parts"]).alias("parts"))

    whole = F.aggregate(ordered, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(body, s["at"] + 1, F.length(body))))
    return docs.withColumn(text, F.when(F.size("spans") > 0, whole).otherwise(body))
