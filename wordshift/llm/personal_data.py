"""Personal data in texts: strict formats, and boosted trees over a wider set of candidates.

Emails, IP addresses, card numbers and phone numbers in their strict formats are
always spans. Wide patterns propose further, overlapping candidates of each kind, such
as phone numbers without a plus sign or emails with the at sign written out. Boosted
trees see a candidate's format and the words around it and add those that look like
real ones. They learn from the corpus's own strict spans, rewritten in the forms that
people also use, against the same spans in other roles (order numbers, versions) and
against dates, series and mistyped numbers. The score that a candidate needs is set
for each kind on texts held back from fitting.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from wordshift.llm import boosting

KINDS = ["email", "ip", "card", "phone"]
#: Cases that the trees are fitted on, at most, and texts that they are taken from, at most about.
TRAINING_CANDIDATES = 20_000
TRAINING_TEXTS = 20_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]|\b(?:at|AT)\b")
_DOT = r"(?: ?[\[(](?:\.|dot)[\])] ?| dot |\.)"
#: Wide patterns of candidates by kind; all lengths are bounded. Group 1 is the candidate, and numbers may overlap.
WIDE = {
    "email": re.compile(rf"([\w.%+-]{{1,64}}(?: ?[\[(]at[\])] ?| at |@)[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}})", re.I),
    "ip": re.compile(rf"(?<![0-9.])([0-9]{{1,4}}(?:(?:{_DOT}|,)[0-9]{{1,4}}){{3}})(?![0-9.])", re.I),
    "card": re.compile(r"(?<![0-9])(?=([0-9]{4}(?:[ .\-/]{0,3}[0-9]{2,6}){2,4})(?![0-9]))"),
    "phone": re.compile(r"(?<![0-9+(])(?=((?:(?:\+|00) ?)?\(?[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){2,5})(?![0-9]))"),
}


class Span(NamedTuple):
    start: int
    end: int


class SpanModel(NamedTuple):
    trees: dict[str, boosting.Boosted]
    needed: dict[str, float]  # probability from which a candidate becomes a span


def _digits(text: str) -> str:
    return text.translate({32: None, 45: None, 40: None, 41: None, 46: None, 43: None, 44: None, 47: None})


def _luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost addresses; the part before each at sign is read backwards, so no text is read twice."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        found = _HOST.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            out.append(Span(start, free))
        at = text.find("@", free)
    return out


def ips(text: str) -> list[Span]:
    """Four dotted numbers of at most 255; taken from the left of longer dotted runs."""
    out = []
    for run in _DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        parts, at, place = run[0].split("."), 0, run.start()
        while at + 4 <= len(parts):
            four = parts[at : at + 4]
            if not all(four):
                place += len(parts[at]) + 1
                at += 1
                continue
            end = place + sum(map(len, four)) + 3
            if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in four):
                out.append(Span(place, end))
            place = end + 1
            at += 4
    return out


def cards(text: str) -> list[Span]:
    """Digits, maybe parted by single spaces or hyphens: 13 to 19 of them that pass the Luhn check."""
    return [Span(*m.span()) for m in _DIGITS.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits)]


def phones(text: str) -> list[Span]:
    """International numbers of 9 to 15 digits that begin with a plus sign."""
    return [Span(*m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


_STRICT = {"email": emails, "ip": ips, "card": cards, "phone": phones}


def strict_spans(text: str) -> dict[str, list[Span]]:
    if not _TELLING.search(text):
        return {kind: [] for kind in KINDS}
    return {kind: find(text) for kind, find in _STRICT.items()}


def wide_candidates(text: str, strict: dict[str, list[Span]]) -> list[tuple[str, Span]]:
    """Candidates of all kinds that overlap no strict span; those of different kinds may overlap."""
    if not _TELLING.search(text):
        return []
    taken = sorted(span for spans in strict.values() for span in spans)
    starts = np.array([s for s, _ in taken], np.int64)
    furthest = np.maximum.accumulate(np.array([0, *(e for _, e in taken)], np.int64))
    out = []
    for kind, pattern in WIDE.items():
        for found in pattern.finditer(text):
            start, end = found.span(1)
            if furthest[np.searchsorted(starts, end)] <= start:
                out.append((kind, Span(start, end)))
    return out


#: Words near a span that say what it is.
_CUES = [
    re.compile(r"mail|write to|contact", re.I),
    re.compile(r"\bip\b|address|host|server|login", re.I),
    re.compile(r"card|visa|credit|payment|account", re.I),
    re.compile(r"phone|call|tel\b|mobile|fax|whatsapp", re.I),
    re.compile(r"\bid\b|order|invoice|version|isbn|page|number|no\.|part|ticket|release|between|from|since|visit|more|available|look", re.I),
]
_NUMBER_GOES_ON = tuple("0123456789+")  # before a candidate, a sign that more belongs to it
_YEAR = re.compile("(?:19|20)[0-9][0-9]$")


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    inner, before, after = text[span.start : span.end], text[max(0, span.start - 30) : span.start], text[span.end : span.end + 15]
    digits = [x for x in inner if x in "0123456789"]
    groups = re.findall("[0-9]+", inner)
    return [
        len(inner), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        len(set(digits)), sum(x.isalpha() for x in inner), *(inner.count(x) for x in " .-([,/@"), inner[:1] in ("+", "("), inner[:2] == "00", inner[:1] == "0",
        max((int(x[:9]) for x in groups), default=0), before[-1:].isalnum(), before.rstrip(" -./(")[-1:] in _NUMBER_GOES_ON, after[:1].isalnum(), before[-1:] in ('"', "=", ":", "#", "$"), before[-2:].isspace(),
        bool(digits) and _luhn("".join(digits)), sum(bool(_YEAR.match(x)) for x in groups), len(re.findall(r"\bdot\b", inner, re.I)),
        *(bool(cue.search(before)) for cue in _CUES), bool(_CUES[-1].match(inner)),
    ]


#: Words that lead to a span of each kind, and words that give a number or name another role.
_LEADS = {
    "email": ["mail me: ", "contact ", "write to "],
    "ip": ["host ", "server ", "address: "],
    "card": ["card ", "visa ", "payment with "],
    "phone": ["phone: ", "call me on ", "tel "],
}
_ROLES = ["order ", "invoice ", "isbn ", "part number ", "ticket no. ", "version ", "page id "]


def _rewritten(kind: str, found: str, draw: random.Random) -> str:
    """A strict span in another form that people use for the same thing."""
    if kind == "email":
        at, dot = draw.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" [at] ", "."), (" at ", ".")])
        name, host = found.split("@")
        return name.rpartition(".")[draw.choice([0, 2])] + at + host.replace(".", dot) if "." in name.strip(".") else name + at + host.replace(".", dot)
    digits = _digits(found)
    if kind == "ip":
        parts = draw.choice([found.split("."), [str(draw.randrange(2 ** draw.choice([1, 4, 8]))) for _ in range(4)]])  # short ones, too
        return draw.choice(["[.]", "(.)", " dot ", "[dot]"]).join(parts)
    if kind == "card":
        return draw.choice([".", "/", " - ", "  "]).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    groups = re.findall("[0-9]+", found)
    local = groups[1:] if len(groups) > 2 else [digits[2:]]  # without the country's code
    local = "".join(str(draw.randrange(10)) for _ in "".join(local))  # the form matters, not the corpus's numbers
    first, second = draw.choice([(3, 3), (3, 4), (4, 3)])
    parts = [local[:first], local[first : first + second], local[first + second :]]
    mark = draw.choice([" ", "-", "."])
    return draw.choice([found, "00" + found[1:], f"({parts[0]}) {parts[1]}{mark}{parts[2]}", mark.join(parts), mark.join(["0" + parts[0][1:], *parts[1:]])])


def _look_alike(kind: str, found: str, draw: random.Random) -> str:
    """Something that the wide pattern of ``kind`` may propose, but that is no personal data."""
    n = draw.randrange
    if kind == "email":
        host = found.split("@")[1]
        return draw.choice([f"more at {host}", f"look at {host}", f"available at {host}", "arrived at home.Then", "stayed at work.They", "sold at 3.50"])
    if kind == "ip":
        parts = [n(10 ** draw.choice([1, 2, 3, 4])) for _ in range(3)]
        parts.insert(n(4), n(256, draw.choice([1000, 10000])))  # more than a part can be
        return draw.choice([",".join(str(n(10 ** draw.choice([1, 2, 3]))) for _ in range(4)), *(mark.join(map(str, parts)) for mark in (".", "[.]", " dot "))])
    if kind == "card":
        digits = _digits(found)
        wrong = digits[:-1] + str((int(digits[-1]) + n(1, 10)) % 10)  # fails the checksum
        return draw.choice(["", " ", "-", ".", "/"]).join(wrong[k : k + 4] for k in range(0, len(wrong), 4))
    year, month, day = n(1900, 2100), n(1, 13), n(1, 29)
    mark = draw.choice([" ", "-", ".", "/"])
    return draw.choice([
        mark.join(f"{n(10000):04}" for _ in range(4)), mark.join(str(n(1000)) for _ in range(4)), f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}", f"{year} {year + 1} {year + 2}", f"{year}-{month:02}-{day:02} {n(24):02}",
        f"{n(1, 999)} {n(1000):03} {n(1000):03}", f"{n(10, 99)} {n(10, 99)} {n(10, 99)} {n(10, 99)}", f"{n(10, 99)}-{n(10, 99)}-{n(10, 99)}",
    ])


def training_cases(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """(kind, truth, features) of cases made from a text's strict spans; the same text gives the same cases."""
    draw = random.Random(zlib.crc32(text.encode()))
    for kind, spans in strict_spans(text).items():
        for start, end in spans:
            found, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
            for truth, lead, form in (
                (1, "", _rewritten(kind, found, draw)),
                (1, draw.choice(_LEADS[kind]), _rewritten(kind, found, draw)),
                (0, draw.choice(_ROLES), _rewritten(kind, found, draw)),
                (0, "", _look_alike(kind, found, draw)),
                (0, draw.choice(_LEADS[kind] + _ROLES), _look_alike(kind, found, draw)),
            ):
                made, at = f"{before}{lead}{form}{after}", len(before) + len(lead)
                for match in WIDE[kind].finditer(made):
                    if match.start(1) < at + len(form) and match.end(1) > at:  # a part of the right span is no right span
                        whole = match.span(1) == (at, at + len(form))
                        yield kind, int(truth and whole), describe(made, Span(*match.span(1)))


def fit(docs: DataFrame, candidates: int = TRAINING_CANDIDATES, precision: float = 0.95, text_col: str = "text", texts: int = TRAINING_TEXTS) -> SpanModel:
    """Fit the trees on at most ``candidates`` different cases from about ``texts`` texts, both chosen by a hash.

    A fifth of the texts sets the needed scores: the lowest at which ``precision`` of the
    held-back cases are right. Repeated texts count once. A kind without strict spans in
    the sample (as in an empty table) has no trees, and nothing is added to its strict spans.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    total = rows.count()
    if total > texts:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * texts / total))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cases = [(kind, truth, hash_share(text), features) for text in batch.column(0).to_pylist() for kind, truth, features in training_cases(text)]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*cases) if cases else [[]] * 4, (pa.string(), pa.int32(), pa.bool_(), pa.list_(pa.float64())))], names=["kind", "truth", "held", "features"])

    cases = rows.mapInArrow(extract, "kind string, truth int, held boolean, features array<double>").distinct()
    found = cases.orderBy(F.xxhash64("kind", "truth", "held", "features"), "kind", "truth", "held", "features").limit(candidates).toPandas()
    trees, needed = {}, {}
    for kind in KINDS:
        own = found[found.kind == kind]
        features = np.stack(own.features.tolist()) if len(own) else np.zeros((0, 1))
        truth, held = own.truth.to_numpy(float), own.held.to_numpy(bool)
        trees[kind] = boosting.fit(features[~held], truth[~held])
        scores = boosting.probability(trees[kind], features[held])
        order = np.argsort(-scores, kind="stable")
        right = np.cumsum(truth[held][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        needed[kind] = max(0.5, float(scores[order][good[-1]])) if len(good) and trees[kind].trees else 2.0
    return SpanModel(trees, needed)


def hash_share(text: str) -> bool:
    """Whether a text belongs to the fifth that is held back."""
    return zlib.crc32(text.encode()) % 5 == 0


def judge(texts: list[str], model: SpanModel) -> tuple[list[list[dict]], list[list[dict]]]:
    """Strict spans of each text by kind as listed, then start, and those that the trees add, in the same order."""
    base, proposals = [], []
    for row, text in enumerate(texts):
        strict = strict_spans(text)
        base.append([{"kind": kind, "start": s, "end": e} for kind in KINDS for s, e in strict[kind]])
        proposals += [(row, kind, span, describe(text, span)) for kind, span in wide_candidates(text, strict)]
    accepted = []
    for kind in KINDS:
        own = [x for x in proposals if x[1] == kind]
        if own:
            scores = boosting.probability(model.trees[kind], np.array([x[3] for x in own], float))
            accepted += [(row, -score, span, kind) for (row, _, span, _), score in zip(own, scores.tolist()) if score >= model.needed[kind]]
    extra: list[list[dict]] = [[] for _ in base]
    taken: dict[int, list[Span]] = {}
    for row, _, span, kind in sorted(accepted):  # of overlapping ones the likeliest stays
        spans = taken.setdefault(row, [])
        at = bisect(spans, span)
        if (not at or spans[at - 1].end <= span.start) and (at == len(spans) or spans[at].start >= span.end):
            spans.insert(at, span)
            extra[row].append({"kind": kind, "start": span.start, "end": span.end})
    for spans in extra:
        spans.sort(key=lambda x: (KINDS.index(x["kind"]), x["start"]))
    return base, extra


def find(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``base_spans`` and ``added_spans``: lists of kind, start, end in code points.

    base_spans holds the strict ones by kind as listed in KINDS, then start; added_spans
    what the trees accept, in the same order, free of overlaps with each other and with
    the strict ones. A null text counts as empty and has none. Columns of these names are
    replaced.
    """
    added = ["base_spans", "added_spans"]
    docs = docs.drop(*(c for c in added if c != text_col))
    names = docs.columns
    where = names.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = judge([text or "" for text in batch.column(where).cast(pa.string()).to_pylist()], shared.value)
            yield pa.record_batch([*batch.columns, *(pa.array(x, span_type) for x in spans)], names=[*names, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.mapInArrow(run, f"{schema}, base_spans {kind}, added_spans {kind}")


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``[kind]`` in the text for each span of ``find``.

    Overlapping spans become one, named after the first. A null text stays null.
    """
    names = docs.columns
    where = names.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def replaced(text: str | None, spans: list[dict]) -> str | None:
        out, done = [], 0
        for span in sorted(spans, key=lambda x: (x["start"], x["end"])):
            if span["start"] >= done:
                out += [text[done : span["start"]], f"[{span['kind']}]"]
            done = max(done, span["end"])
        return "".join([*out, text[done:]]) if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(where).to_pylist()
            base, extra = judge([text or "" for text in texts], shared.value)
            new = pa.array([replaced(text, a + b) for text, a, b in zip(texts, base, extra)], batch.schema.field(where).type)
            yield pa.record_batch([new if k == where else column for k, column in enumerate(batch.columns)], names=names)

    return docs.mapInArrow(run, docs.schema)
