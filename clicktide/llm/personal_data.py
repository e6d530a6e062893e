"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns give the base spans. A character tagger, trained on windows
around base spans of the corpus and on rewritten forms of them (other
separators, spaces around the @ sign, missing country codes), adds spans that
the patterns miss. Everything looked for holds a digit or an @ sign, so only
the surroundings of such characters are tagged, in overlapping windows; each
character takes its tag from the window in which it lies most central.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.common import map_rows, read_table, staged
from clicktide.llm.tagger import Tagger, character_codes

KINDS = ("email", "ip", "card", "phone")
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
SIGNAL = re.compile(r"[0-9@]")
WINDOW = 96
STRIDE = 48
MARGIN = 24
# Windows that the tagger is trained on, chosen by a hash of doc_id.
TRAINING_WINDOWS = 1200
PASSES = 8
TAG_BATCH = 256


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all strict matches, by start and then kind.

    Per kind, matches are leftmost and do not overlap; a match that fails its
    check is dropped without looking inside it again. Addresses are found from
    their @ sign, which keeps long texts without spaces linear.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = done + len(text[done:at].rstrip(MAILBOX))
        if domain and start < at:
            found.append((start, 0, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    if any(d in text for d in "0123456789"):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = NOT_DIGIT.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def plausible(kind: str, text: str) -> bool:
    """What a tagged span must hold to count as its kind."""
    digits = NOT_DIGIT.sub("", text)
    if kind == "email":
        return "@" in text and "." in text[text.index("@") :]
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 7 <= len(digits) <= 15


def signal_windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover the surroundings of digits and @ signs."""
    starts, covered = [], -1
    for m in SIGNAL.finditer(text):
        while m.end() + MARGIN > covered and covered < len(text):
            start = max(m.start() - MARGIN, covered - (WINDOW - STRIDE), 0)
            starts.append(start)
            covered = start + WINDOW
    return starts


def padded_codes(text: str, start: int) -> np.ndarray:
    return character_codes(text[start : start + WINDOW].ljust(WINDOW))


def tagged_spans(text: str, starts: list[int], tags: np.ndarray) -> list[tuple[int, int, str]]:
    """Reconcile the tags of a text's overlapping windows and read the spans off."""
    central: dict[int, tuple[int, int]] = {}
    for start, row in zip(starts, tags.tolist(), strict=True):
        for k, tag in enumerate(row):
            depth = min(k, WINDOW - 1 - k)
            if central.get(start + k, (-1, 0))[0] < depth:
                central[start + k] = depth, tag
    spans, begin, before, last = [], 0, 0, -2
    for place in [*sorted(central), len(text) + 2 * WINDOW]:
        tag = central.get(place, (0, 0))[1]
        if before and (tag != before or place != last + 1):
            part = text[begin : last + 1]
            left = begin + len(part) - len(part.lstrip())
            spans.append((left, left + len(part.strip()), KINDS[before - 1]))
        if tag != before or place != last + 1:
            begin = place
        before, last = tag, place
    return [s for s in spans if s[0] < s[1] and plausible(s[2], text[s[0] : s[1]]) and not cuts_word(text, s[0], s[1])]


def cuts_word(text: str, start: int, end: int) -> bool:
    """Whether a span begins or ends inside a number or word."""
    return text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()


def all_spans(texts: list[str], tagger: Tagger | None) -> Iterator[tuple[list, list]]:
    """Per text, the base spans and the base spans with those that the tagger adds."""
    bases = [base_spans(text) for text in texts]
    starts = [signal_windows(text) if tagger else [] for text in texts]
    jobs = [(i, s) for i, own in enumerate(starts) for s in own]
    tags = np.zeros((len(jobs), WINDOW), np.int8)
    for at in range(0, len(jobs), TAG_BATCH):
        tags[at : at + TAG_BATCH] = tagger.tag(np.array([padded_codes(texts[i], s) for i, s in jobs[at : at + TAG_BATCH]]))
    at = 0
    for text, base, own in zip(texts, bases, starts, strict=True):
        spans = list(base)
        for start, end, kind in tagged_spans(text, own, tags[at : at + len(own)]) if own else ():
            if all(end <= s or e <= start for s, e, _ in base):
                spans.append((start, end, kind))
        at += len(own)
        yield base, sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def rewritten(kind: str, value: str, chance: random.Random) -> str:
    """Another way in which people write the same address or number."""
    if kind == "email":
        return value.replace("@", chance.choice([" @ ", " @", "@ "]))
    if kind == "ip":
        return value.replace(".", chance.choice(["[.]", " . ", "(.)"]))
    if kind == "card":
        digits = NOT_DIGIT.sub("", value)
        return chance.choice([".", "/", "  ", " | "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    local = NOT_DIGIT.sub("", value)[-10:]
    area, office, line = local[:-7], local[-7:-4], local[-4:]
    return chance.choice([f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"+1 | ({area}) | {office}-{line}", f"{area} {office} {line}"])


def training_windows(examples: list[tuple[str, list]]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of example windows: as found, and with every span rewritten."""
    chance, codes, tags = random.Random(7), [], []
    for text, spans in examples:
        for change in (False, True):
            out, marks, done = "", [], 0
            for start, end, kind in spans:
                if start < done:
                    continue
                value = rewritten(kind, text[start:end], chance) if change else text[start:end]
                out += text[done:start] + value
                marks += [0] * (start - done) + [KINDS.index(kind) + 1] * len(value)
                done = end
            out, marks = out + text[done:], marks + [0] * (len(text) - done)
            shift = chance.randrange(max(1, len(out) - WINDOW + 1))
            codes.append(padded_codes(out, shift))
            tags.append((marks[shift : shift + WINDOW] + [0] * WINDOW)[:WINDOW])
            if not spans:
                break
    return np.array(codes), np.array(tags)


def train_tagger(docs: DataFrame, windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger from at most ``windows`` example windows; None if the documents hold no base span.

    Up to two thirds of them hold personal data, however rare it is in the documents.
    """

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            text = row["text"] or ""
            signal = SIGNAL.search(text)
            if not signal:
                continue
            spans = base_spans(text)
            middle = spans[(row["doc_id"] or 0) % len(spans)][0] if spans else signal.start()
            window = text[max(0, middle - WINDOW // 2) : middle + WINDOW]
            yield {"doc_id": row["doc_id"], "window": window, "marked": bool(spans)}

    found = staged(map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, window string, marked boolean"), "windows")
    order = (F.xxhash64("doc_id"), "window")
    marked = found.filter("marked").orderBy(*order).limit(windows * 2 // 3).collect()
    others = found.filter("not marked").orderBy(*order).limit(windows // 3).collect()
    examples = [(r.window, base_spans(r.window)) for r in marked + others]
    if not any(spans for _, spans in examples):
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.learn(*training_windows(examples), PASSES)
    return tagger


def grouped(rows: Iterable[dict], size: int = 64) -> Iterator[list[dict]]:
    """Lists of a few rows, whose windows are tagged together."""
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Per document the number of base spans of each kind, a digest of the base
    spans, and all spans as text. Null and empty texts have none."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for group in grouped(rows):
            for row, (base, spans) in zip(group, all_spans([r["text"] or "" for r in group], tagger), strict=True):
                kinds = [kind for _, _, kind in base]
                digest = hashlib.sha256(listed(base).encode()).hexdigest()
                yield {"doc_id": row["doc_id"], "base_sha256": digest, "spans": listed(spans)} | {f"n_{k}": kinds.count(k) for k in KINDS}

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask_text(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The documents with personal data masked; a null text stays null, other columns stay as they are."""
    schema, columns = docs.schema.simpleString()[7:-1], docs.columns

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for group in grouped(rows):
            for row, (_, spans) in zip(group, all_spans([r["text"] or "" for r in group], tagger), strict=True):
                yield row | {"text": mask_text(row["text"], spans)} if spans else row

    return map_rows(docs.select(*columns), make, schema, 512)


def find_corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return find_personal_data(docs, train_tagger(docs))
