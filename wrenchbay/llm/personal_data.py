"""Finding and masking personal data in whole texts.

Two layers propose spans:

* Exact rules find e-mail addresses, IPv4 addresses, card numbers (Luhn) and
  international phone numbers.  Their spans are always kept.
* High-recall generators propose everything that might be personal data in
  another form: spelled-out addresses ("name at mail dot com"), national
  phone numbers, social security and account numbers.  Boosted trees score
  each candidate by its format and the words before it, and a threshold per
  kind, calibrated on held-out examples for a false-positive rate, selects.
  Of overlapping candidates the best-scored stays.

The trees learn from examples that `example_texts` writes from templates with
a fixed seed: personal data in context, and look-alikes such as order numbers,
dates and versions.  Training takes about a second and no corpus rows.

Everything happens in one pass over the texts, without a shuffle.  Defined
results: a null or empty text has no spans.  Positions are code points, the
end is exclusive.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.llm.boosting import fit_trees, predict_trees

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("address", "local_phone", "identity", "account")
KINDS = BASE_KINDS + ADDED_KINDS
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile("[0-9]+")
_GENERATORS = {
    "address": re.compile(r"(?<![\w.])[A-Za-z0-9._-]{1,64} ?(?:\(at\)|\[at\]|\{at\}| at ) ?[A-Za-z0-9-]{1,63}"
                          r"(?: ?(?:\(dot\)|\[dot\]|\{dot\}| dot ) ?[A-Za-z0-9-]{1,63})+"),
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![\w-])"),
    "identity": re.compile(r"(?<![\w-])[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
}
# Words that announce each kind of personal data.
_CUES = {
    "address": ("mail", "email", "e-mail", "contact", "write", "reach"),
    "local_phone": ("phone", "call", "tel", "mobile", "cell", "fax", "dial", "telephone", "whatsapp"),
    "identity": ("ssn", "social", "security", "identity"),
    "account": ("iban", "account", "bank", "transfer"),
}
_OTHER_CUES = ("order", "invoice", "version", "page", "isbn", "ref", "part", "date", "year", "serial", "room", "score")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) by the exact rules, by start and then in the order of the kinds."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:  # from sign to sign, so that a long run of letters is read once
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            spans.append((at - local, domain.end(), "email"))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if not _NUMBER.search(text):
        return spans
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def propose_spans(text: str) -> list[tuple[int, int, str]]:
    """Everything that might be personal data in another form; spans may overlap."""
    spans = [(*m.span(), "address") for m in _GENERATORS["address"].finditer(text)] if "dot" in text else []
    done = dict.fromkeys(ADDED_KINDS, 0)
    for run in _NUMBER.finditer(text):  # the other kinds begin at a number, or just before it
        at = run.start()
        for kind, start in (("local_phone", at - (text[at - 1: at] == "(")), ("identity", at), ("account", at - 2)):
            if start >= done[kind] and (m := _GENERATORS[kind].match(text, start)):
                spans.append((*m.span(), kind))
                done[kind] = m.end()
    return spans


def span_features(text: str, span: tuple[int, int, str]) -> list[float]:
    """Format and context of a candidate."""
    start, end, kind = span
    value, before = text[start:end], re.findall(r"[\w-]+", text[max(0, start - 40): start].lower())[-4:]
    digits = _digits(value)
    groups = re.findall("[0-9]+", value)
    return [
        ADDED_KINDS.index(kind), end - start, len(digits), len(groups), max(map(len, groups), default=0),
        len(groups[-1]) if groups else 0, value.count("-"), value.count(" "), value.count("."), value.count("/"),
        float("(" in value or "[" in value or "{" in value),
        float(any(w in _CUES[kind] for w in before)), float(any(w in _OTHER_CUES for w in before)),
        float(bool(groups) and groups[0][:2] in ("19", "20") and len(groups[0]) == 4),
        float(re.search(r"dot\W*(com|org|net|io|edu|de|fr|es)\W*$", value.lower()) is not None),
    ]


def example_texts(count: int = 6000, seed: int = 7) -> list[tuple[str, tuple[int, int, str], int]]:
    """(text, span, label): made-up personal data (1) and look-alikes (0) in short contexts."""
    pick = random.Random(seed)
    number = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    name = lambda: "".join(pick.choice("abcdefghijklmnoprstuvw") for _ in range(pick.randint(3, 8)))
    joined = lambda sizes, mark: mark.join(number(n) for n in sizes)

    def value(kind: str, real: bool) -> str:
        if kind == "address":
            mark = pick.choice([" {} ", "({})", " [{}] "]) if real else " {} "
            return (f"{name()}{mark.format('at')}{name()}{mark.format('dot')}{pick.choice(['com', 'org', 'net', 'de', 'fr'])}"
                    if real else f"{name()} at {name()} dot {name()}")
        if kind == "local_phone":
            if real:
                return pick.choice([f"({number(3)}) {number(3)}-{number(4)}", joined((3, 3, 4), "-"), joined((2, 2, 2, 2, 2), " "),
                                    joined((4, 3, 4), " "), joined((3, 3, 4), ".")])
            return pick.choice([f"{pick.randint(1900, 2030)}-{pick.randint(10, 12)}-{pick.randint(10, 28)}",
                                f"{pick.randint(10, 28)}/{pick.randint(10, 12)}/{pick.randint(1950, 2030)}", joined((2, 2), "."),
                                joined((4, 4), "-"), joined((5, 3, 5), "-"), joined((3, 3), " "), joined((2, 3), "/")])
        if kind == "identity":
            return joined((3, 2, 4), "-" if real or pick.random() < 0.5 else " ")
        return (pick.choice("DFEGI") + pick.choice("ERSBT") + number(2)
                + "".join((" " if real else "") + number(4) for _ in range(pick.randint(3, 5))))

    rows = []
    for i in range(count):
        kind, real = ADDED_KINDS[i % 4], pick.random() < 0.5
        cue = pick.choice(_CUES[kind]) if real and pick.random() < 0.9 else pick.choice(_OTHER_CUES) if pick.random() < 0.5 else name()
        before = f"{name()} {name()} {cue}{pick.choice([' ', ': ', ' is '])}"
        text = f"{before}{value(kind, real)} {name()}"
        rows += [(text, span, int(real)) for span in propose_spans(text) if span[2] == kind]
    return rows


def fit_candidate_model(false_positive_rate: float = 0.002) -> dict:
    """Trees and a threshold per kind, the least at which so few held-out look-alikes pass."""
    rows = example_texts()
    x = np.array([span_features(text, span) for text, span, _ in rows])
    y = np.array([label for *_, label in rows], dtype=float)
    held = np.arange(len(y)) % 3 == 0
    model = fit_trees(x[~held], y[~held])
    score = predict_trees(model, x[held])
    model["threshold"] = {}
    for k, kind in enumerate(ADDED_KINDS):
        wrong = score[(x[held][:, 0] == k) & (y[held] == 0)]
        limit = float(np.quantile(wrong, 1 - false_positive_rate)) if len(wrong) else 0.5
        model["threshold"][kind] = min(max(limit, 0.9), 0.999)
    return model


def find_spans(texts: list[str], model: dict) -> list[list[tuple[int, int, str]]]:
    """All spans per text: those of the exact rules, and accepted candidates that overlap none of them."""
    found = [base_spans(t) for t in texts]
    owners, spans, x = [], [], []
    for i, text in enumerate(texts):
        for span in propose_spans(text):
            owners.append(i)
            spans.append(span)
            x.append(span_features(text, span))
    if x:
        score = predict_trees(model, np.array(x))
        taken: dict[int, bytearray] = {}  # by text, which characters lie in a span
        for k in np.argsort(-score, kind="stable"):
            i, (start, end, kind) = owners[k], spans[k]
            if score[k] < model["threshold"][kind]:
                continue
            if i not in taken:
                taken[i] = bytearray(len(texts[i]))
                for s, e, _ in found[i]:
                    taken[i][s:e] = b"\1" * (e - s)
            if 1 not in taken[i][start:end]:
                taken[i][start:end] = b"\1" * (end - start)
                found[i].append((start, end, kind))
        for i in set(owners):
            found[i].sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return found


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document the number of spans of each exact kind, a digest of those, and all spans."""
    model = fit_candidate_model()

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
    def scan(texts):
        import pandas as pd

        rows = []
        for spans in find_spans(["" if t is None else t for t in texts], model):
            base = [s for s in spans if s[2] in BASE_KINDS]
            counts = [sum(s[2] == kind for s in base) for kind in BASE_KINDS]
            rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), len(spans) - len(base)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    return docs.select("doc_id", scan(F.col(text)).alias("found")).select("doc_id", "found.*")


def mask_spans(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans are masked as one."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in `text`, and `n_chars`, if there, brought in line."""
    model = fit_candidate_model()

    @F.pandas_udf("string")
    def mask(texts):
        import pandas as pd

        found = find_spans(["" if t is None else t for t in texts], model)
        return pd.Series([None if t is None else mask_spans(t, spans) for t, spans in zip(texts, found)], dtype=object)

    masked = docs.withColumn("text", mask("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
