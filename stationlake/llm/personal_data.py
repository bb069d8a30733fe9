"""E-mail addresses, IP addresses, card numbers and phone numbers in texts.

Two detectors work together. Patterns with checks (Luhn digit, number ranges) find the well-formed
cases. A character tagger, trained on cases that the patterns found and on the same cases written in
other ways, adds those that the patterns miss, such as phone numbers without a country code.

The tagger reads overlapping windows. Each character takes its label from the window that has it in
its middle half, so a span that crosses windows comes out whole. All four kinds hold a digit or an @
sign; windows with neither are not read, since no span in them would be kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.tagger import Tagger, classes

KINDS = ("email", "ip", "card", "phone")
#: Length of a window; its middle half is what it decides on.
WINDOW = 128
CORE = WINDOW // 2
#: Windows labelled at a time.
BLOCK_WINDOWS = 4096
#: Texts that the tagger learns from at most.
MAX_SAMPLES = 1500

EVIDENCE = regex.compile("[0-9@]")
#: An address or number begins where its first run of characters begins, or where the last match ended.
PATTERNS = {
    "email": regex.compile(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))
    if kind == "email":
        return True
    digits = _digits(text)
    return 9 <= len(digits) <= 15 if kind == "phone" else 12 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the well-formed cases, by start and then kind."""
    found = [
        (m.start(), m.end(), kind)
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for m in pattern.finditer(text)
        if is_valid(kind, m[0])
    ]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def is_plausible(kind: str, text: str) -> bool:
    """What a span from the tagger must hold besides its look; a card number's check digit counts here too."""
    digits = _digits(text)
    if kind == "email":
        return regex.search(r"\w[ (]*@[ )]*\w+\.\w", text) is not None
    if kind == "ip":
        parts = regex.findall("[0-9]+", text)
        return len(parts) == 4 and is_valid("ip", ".".join(parts))
    return 7 <= len(digits) <= 15 if kind == "phone" else is_valid("card", digits)


def window_rows(codes: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and characters of the windows that hold evidence. Window k decides on characters k * CORE on."""
    margin = CORE // 2
    near = np.concatenate([(evidence - margin) // CORE, evidence // CORE, (evidence + margin) // CORE])
    numbers = np.unique(near[(near >= 0) & (near * CORE < len(codes))])
    at = numbers[:, None] * CORE - margin + np.arange(WINDOW)
    inside = (at >= 0) & (at < len(codes))
    return numbers, np.where(inside, classes(codes[np.clip(at, 0, len(codes) - 1)]), 0)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, str]]]:
    """Spans that the tagger finds in each text."""
    found: list[list] = [[] for _ in texts]
    waiting, rows = [], 0
    for i, text in enumerate(texts):
        evidence = np.array([m.start() for m in EVIDENCE.finditer(text)], np.int64)
        if len(evidence):
            numbers, windows = window_rows(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), evidence)
            waiting.append((i, numbers, windows))
            rows += len(numbers)
        if waiting and (rows >= BLOCK_WINDOWS or i == len(texts) - 1):
            _label(waiting, texts, tagger, found)
            waiting, rows = [], 0
    if waiting:
        _label(waiting, texts, tagger, found)
    return found


def _label(waiting: list, texts: list[str], tagger: Tagger, found: list[list]) -> None:
    windows = np.concatenate([w for _, _, w in waiting])
    blocks = [tagger.label(windows[at : at + BLOCK_WINDOWS]) for at in range(0, len(windows), BLOCK_WINDOWS)]
    middle = np.concatenate(blocks)[:, CORE // 2 : CORE // 2 + CORE]
    at = 0
    for i, numbers, _ in waiting:
        labels = np.zeros((len(texts[i]) // CORE + 1, CORE), np.int8)
        labels[numbers] = middle[at : at + len(numbers)]
        at += len(numbers)
        labels = labels.ravel()[: len(texts[i])]
        edges = np.concatenate(([0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if labels[start]:
                kind = KINDS[labels[start] - 1]
                cut = texts[i][start:end]
                start, end = start + len(cut) - len(cut.lstrip()), end - len(cut) + len(cut.rstrip())
                whole = not EVIDENCE.match(texts[i][start - 1 : start]) and not EVIDENCE.match(texts[i][end : end + 1])
                if whole and is_plausible(kind, texts[i][start:end]):
                    found[i].append((start, end, kind))


def all_spans(texts: list[str | None], tagger: Tagger) -> list[list[tuple[int, int, str, bool]]]:
    """Spans of both detectors; the last value says whether a pattern found it. Tagged spans that touch one are left out."""
    texts = [t or "" for t in texts]
    some = [i for i, t in enumerate(texts) if EVIDENCE.search(t)]
    result: list[list] = [[] for _ in texts]
    for i, tagged in zip(some, tagged_spans([texts[i] for i in some], tagger)):
        sure = pattern_spans(texts[i])
        more = [x for x in tagged if all(x[1] <= a or b <= x[0] for a, b, _ in sure)]
        result[i] = sorted([(*x, True) for x in sure] + [(*x, False) for x in more], key=lambda x: (x[0], KINDS.index(x[2])))
    return result


def rewritten(text: str, spans: list[tuple[int, int, str]], rng: np.random.Generator) -> tuple[str, list]:
    """The text with its spans written in other usual ways."""
    out, new, at = "", [], 0
    for start, end, kind in spans:
        value = text[start:end]
        digits = _digits(value)
        if kind == "phone":
            local = digits[-10:]
            forms = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "00" + digits[:-10] + " {} {} {}")
            value = forms[rng.integers(len(forms))].format(local[:3], local[3:6], local[6:])
        elif kind == "card":
            value = " -."[rng.integers(3)].join(digits[i : i + 4] for i in range(0, len(digits), 4))
        elif kind == "email":
            value = value.replace("@", (" @ ", "@", "(@)")[rng.integers(3)])
        out += text[at:start] + value
        new.append((len(out) - len(value), len(out), kind))
        at = end
    return out + text[at:], new


def train_tagger(texts: list[str], steps: int = 150) -> Tagger:
    """Learn from what the patterns find in short texts and from rewritten copies of these.

    Numbers that look like a card but fail its check digit are left out: their look says nothing.
    """
    rng = np.random.default_rng(0)
    rows, labels = [], []
    for text in texts:
        spans = []
        for span in pattern_spans(text):  # of spans that overlap, the first
            if not spans or spans[-1][1] <= span[0]:
                spans.append(span)
        unsure = any(12 <= len(_digits(m[0])) <= 19 and not passes_luhn(_digits(m[0])) for m in PATTERNS["card"].finditer(text))
        for copy, own in [] if unsure else [(text, spans), *([rewritten(text, spans, rng), rewritten(text, spans, rng)] if spans else [])]:
            codes = np.frombuffer(copy.encode("utf-32-le", "replace"), "<u4")[:WINDOW]
            row, label = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, np.int64)
            row[: len(codes)] = classes(codes)
            for start, end, kind in own:
                label[start:end] = 1 + KINDS.index(kind)
            rows.append(row)
            labels.append(label)
    tagger = Tagger(1 + len(KINDS))
    if rows:
        tagger.train(np.stack(rows), np.stack(labels), steps)
    else:
        tagger.weights["bias"][0] = 100  # nothing learnt, nothing found
    return tagger


def fit_tagger(docs: DataFrame, text_col: str = "text", max_samples: int = MAX_SAMPLES) -> Tagger:
    """Train on the surroundings of the first digit or @ in at most ``max_samples`` texts, chosen by a hash."""
    first = F.regexp_instr(F.col(text_col), F.lit("[0-9@]"))
    start = F.greatest(first - 40, F.lit(1))
    near = docs.where(first > 0).select(F.substring(F.col(text_col), start, F.lit(WINDOW)).alias("near"))
    return train_tagger([r.near for r in near.orderBy(F.xxhash64("near")).limit(max_samples).collect()])


SPANS = "array<struct<start:long,end:long,kind:string,by_pattern:boolean>>"


def personal_data(text: str | Column, tagger: Tagger) -> Column:
    """A text column's spans by start and kind, in code points, ends exclusive. Null and empty texts have none."""
    fields = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())]))

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        keys = ("start", "end", "kind", "by_pattern")
        return pa.array([[dict(zip(keys, s)) for s in spans] for spans in all_spans(texts.to_pylist(), tagger)], fields)

    return find(text)


def masked(text: str | Column, tagger: Tagger) -> Column:
    """The text with each stretch of personal data replaced by its first kind in brackets. Null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        return pa.array([without(t, s) if s else t for t, s in zip(rows, all_spans(rows, tagger))], pa.string())

    return mask(text)


def without(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
