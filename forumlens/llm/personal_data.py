"""Personal data in texts: fixed patterns, and a trained character tagger.

Patterns find e-mail addresses, IP addresses, payment card and telephone numbers.  The tagger
adds secrets such as passwords and access tokens, which have no fixed form, and whatever it
sees of the other kinds that the patterns miss, such as telephone numbers without a plus sign.
It reads every whole text in overlapping windows, whose scores are averaged and decoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.tagger import PADDING, Tagger, character_codes
from forumlens.llm.texts import read_table, text_groups

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
TAGS = ("none", *KINDS, SECRET)

_LOCAL = r"[A-Za-z0-9._%+-]"
_ADDRESS = _LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_EMAIL, _EMAIL_HERE = re.compile(f"(?<!{_LOCAL}){_ADDRESS}"), re.compile(_ADDRESS)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# What may be personal data in the text around invented examples.
_UNLABELLED = re.compile(r"[=:]\s*\S+|\S*[0-9@]\S*")

WINDOW, STRIDE = 1024, 960
TOGETHER = 1024  # windows read at once, about
TRAINING_WINDOW = 96
TRAINING_TEXTS = 400
TRAINING_CHARACTERS = 2000  # of each such text, from a place chosen by its hash
TRAINING_WINDOWS = 3500

_DATE = re.compile(r"[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}|[0-9]:[0-9]")
_GOES_ON = re.compile(r"[-./]?[0-9]")  # a number that does not end here
_NUMBER_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[re.Match]:
    """Leftmost matches without trying every start inside a long run of address characters."""
    place = 0
    while found := (place and _EMAIL_HERE.match(text, place)) or _EMAIL.search(text, place):
        yield found
        place = found.end()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in characters, by start and then by kind as listed in ``KINDS``."""
    spans: list[Span] = []
    if "@" in text:
        spans += [("email", *m.span()) for m in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.group().split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text)
                      if 10 <= sum(c.isdigit() for c in m.group()) <= 15]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans of every kind that the tagger sees in each text."""
    codes = [character_codes(text) for text in texts]
    windows = [(row, first) for row, code in enumerate(codes) if len(code)
               for first in range(0, max(1, len(code) - (WINDOW - STRIDE)), STRIDE)]
    scores = [np.zeros((len(code), len(TAGS)), np.float32) for code in codes]
    cover = [np.zeros((len(code) if len(code) > WINDOW else 0, 1), np.float32) for code in codes]
    # A place counts more in the window where it lies further from the edge.
    weight = np.minimum(np.arange(WINDOW) + 1, WINDOW - np.arange(WINDOW)).astype(np.float32)[:, None]
    windows.sort(key=lambda window: len(codes[window[0]]) - window[1])
    share = -(-len(windows) // max(1, round(len(windows) / TOGETHER)))
    for start in range(0, len(windows), max(1, share)):
        some = windows[start:start + share]
        lengths = np.array([min(WINDOW, len(codes[row]) - first) for row, first in some])
        block = np.full((len(some), lengths[-1]), PADDING)
        for line, (row, first) in zip(block, some):
            part = codes[row][first:first + WINDOW]
            line[:len(part)] = part
        for (row, first), score in zip(some, tagger.emissions(block, lengths)):
            if len(codes[row]) <= WINDOW:  # the only window of its text
                scores[row] = score[:len(codes[row])]
                continue
            length = min(WINDOW, len(codes[row]) - first)
            scores[row][first:first + length] += score[:length] * weight[:length]
            cover[row][first:first + length] += weight[:length]
    # Stretches between places that are surely "none" are decoded by themselves, with one such place on each side.
    places, stretches = [], []
    for row, (score, seen) in enumerate(zip(scores, cover)):
        if not len(score):
            continue
        if len(seen):
            score /= seen
        edges = np.flatnonzero(np.diff(tagger.open_places(score), prepend=False, append=False))
        for first, last in edges.reshape(-1, 2).tolist():
            score[max(0, first - 1):first, 1:] = score[last:last + 1, 1:] = -1e4
            places.append((row, max(0, first - 1)))
            stretches.append(score[max(0, first - 1):last + 1])
    spans: list[list[Span]] = [[] for _ in texts]
    for (row, start), tag in zip(places, tagger.best_tags(stretches)):
        cuts = np.flatnonzero(np.diff(tag)) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tag)]):
            if tag[first]:
                spans[row].append((TAGS[tag[first]], start + first, start + last))
    return spans


def plausible(kind: str, value: str, before: str, after: str) -> bool:
    """Whether a value that the tagger found between two texts can be of its kind at all."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        name, _, host = value.rpartition("@")
        return bool(name) and "." in host.strip(".")
    if kind == "ip":
        return bool(_NUMBER_PARTS.fullmatch(value)) and all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    if kind == "phone":
        partial = _GOES_ON.match(before[::-1]) or _GOES_ON.match(after)
        return 9 <= len(digits) <= 15 and len(digits) < len(value) and not partial and not _DATE.search(value)
    # A secret of letters only is a word unless something is set to it.
    return len(value) >= 6 and (not value.isalpha() or before.rstrip(" \"'").endswith(("=", ":")))


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and those that the tagger adds outside of them."""
    result = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        base, added = pattern_spans(text), []
        for kind, start, end in tagged:
            while start and text[start - 1].isalnum() and text[start].isalnum():  # a token is never cut
                start -= 1
            while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
                end += 1
            value = text[start:end]
            start, end = start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())
            if start < end and plausible(kind, text[start:end], text[max(0, start - 8):start], text[end:end + 2]) and not any(s < end and start < e for _, s, e in base + added):
                added.append((kind, start, end))
        result.append((base, added))
    return result


def _invented_value(kind: str, rng: np.random.Generator) -> tuple[str, str, str]:
    """Text before, value and text after of an invented example; ``none`` gives harmless numbers."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    letters = lambda n, pool="abcdefghijklmnopqrstuvwxyz": "".join(rng.choice(list(pool), n))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == "email":
        return "", f"{letters(rng.integers(3, 10))}{pick('', '.' + digits(2), '_' + letters(3))}@" \
                   f"{letters(rng.integers(3, 9))}{pick('', digits(1))}.{pick('com', 'org', 'example.com', 'de')}", ""
    if kind == "ip":
        return "", ".".join(str(n) for n in rng.integers(0, 256, 4)), ""
    if kind == "card":
        number = digits(15)
        number += next(last for last in "0123456789" if _luhn(number + last))
        return "", pick(number, " ".join(number[i:i + 4] for i in range(0, 16, 4))), ""
    if kind == "phone":
        return "", pick(f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}",
                        f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                        f"0{digits(3)} {digits(7)}", f"0{digits(2)}/{digits(7)}", f"{digits(3)}.{digits(3)}.{digits(4)}"), ""
    if kind == SECRET:
        name = pick("token", "api_key", "secret", "password", "Password", "passwd", "pwd", "access_key", "auth")
        lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        if rng.random() < 0.3:  # keys that services give out are known by their first letters
            return "", pick("AKIA" + letters(16, upper + "0123456789"), "ghp_" + letters(36, upper + lower + "0123456789"),
                            "sk_live_" + letters(24, upper + lower + "0123456789")), ""
        value = pick(letters(40, "0123456789abcdef"), letters(rng.integers(16, 33), "0123456789abcdef"),
                     letters(rng.integers(20, 44), upper + lower + "0123456789"), letters(rng.integers(12, 40), upper + lower),
                     letters(rng.integers(6, 20)), letters(rng.integers(6, 12), lower + "0123456789"),
                     letters(rng.integers(6, 12), upper + lower + "0123456789!#$%&*-_"))
        before, after = pick((' = "', '"'), (": ", ""), ("=", ""), (" = '", "'"))
        return name + before, value, after
    word, hexadecimal = letters(rng.integers(2, 10)), "0123456789abcdef"
    day = f"{rng.integers(1990, 2030)}-{rng.integers(1, 13):02}-{rng.integers(1, 29):02}"
    time = f"{rng.integers(0, 24):02}:{rng.integers(0, 60):02}:{rng.integers(0, 60):02}"
    if rng.random() < 0.5:  # long numbers, dates and hashes, which look most like personal data
        return "", pick(digits(rng.integers(8, 20)), f"16{digits(8)}", f"17{digits(11)}", f"{day} {time}", f"{day}T{time}.{digits(3)}Z",
                        f"97{pick('8', '9')}-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", f"978{digits(10)}",
                        letters(40, hexadecimal), letters(rng.integers(7, 13), hexadecimal), letters(64, hexadecimal),
                        f"{letters(8, hexadecimal)}-{letters(4, hexadecimal)}-{letters(4, hexadecimal)}-{letters(12, hexadecimal)}",
                        f"{rng.integers(1, 31)}.{rng.integers(1, 13)}.{rng.integers(1950, 2030)}", f"#{digits(7)}",
                        f"{digits(3)},{digits(3)},{digits(3)}.{digits(2)}", f"{digits(4)}-{digits(4)}"), ""
    return "", pick(digits(4), digits(2) + "." + digits(2), f"{digits(2)}/{digits(2)}/20{digits(2)}", "v" + digits(1) + "." + digits(1),
                    digits(rng.integers(1, 8)), letters(5) + digits(2), f"{word}: {letters(5)}", f'{word} = "{letters(6)}"',
                    day, word.upper(), f"{pick('password', 'token', 'secret')} {word}"), ""


def labelled_windows(texts: list[str], count: int = TRAINING_WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """Windows of real text with one or two invented values each, and the tags of their characters."""
    rng = np.random.default_rng(3)
    codes, tags = np.full((count, TRAINING_WINDOW), PADDING), np.zeros((count, TRAINING_WINDOW), np.int64)
    texts = [_UNLABELLED.sub("", text) for text in texts]
    for row in range(count):
        parts, marks = "", []
        for _ in range(rng.integers(0, 3)):
            text = texts[rng.integers(len(texts))] if texts else ""
            start = int(rng.integers(0, max(1, len(text) - 40)))
            tag = int(rng.integers(0, len(TAGS)))
            before, value, after = _invented_value(TAGS[tag], rng)
            near = text[start:start + int(rng.integers(0, 40))] + (" " if rng.random() < 0.9 else "")
            marks += [0] * len(near + before) + [tag] * len(value) + [0] * len(after)
            parts += near + before + value + after
        text = texts[rng.integers(len(texts))] if texts else ""
        tail = text[int(rng.integers(0, max(1, len(text) - 40))):][:TRAINING_WINDOW]
        line = (parts + (" " if rng.random() < 0.9 else rng.choice(list("#$%&*!,."))) + tail)[:TRAINING_WINDOW]
        codes[row, :len(line)] = character_codes(line)
        tags[row, :min(len(marks), TRAINING_WINDOW)] = marks[:TRAINING_WINDOW]
    return codes, tags


def fit_tagger(documents: DataFrame) -> Tagger:
    """Train on invented values set into excerpts of about ``TRAINING_TEXTS`` documents."""
    filled = documents.where("length(text) > 0")
    share = max(1, filled.count() // TRAINING_TEXTS)
    order, length = F.xxhash64("doc_id", F.lit(41)), F.length("text")
    place = F.pmod(F.xxhash64("doc_id", F.lit(42)), F.greatest(length - TRAINING_CHARACTERS, F.lit(1)))
    excerpt = F.substring("text", place.cast("int") + 1, F.lit(TRAINING_CHARACTERS)).alias("text")
    # The limit only matters where many rows share an id, and so a hash.
    rows = filled.where(F.pmod(order, F.lit(share)) == 0).orderBy(order).select(excerpt).limit(2 * TRAINING_TEXTS).collect()
    tagger = Tagger(len(TAGS))
    tagger.train(*labelled_windows(sorted(row.text for row in rows)))
    return tagger


def personal_data(text: Column, tagger: Tagger) -> Column:
    """Two lists of spans (kind, start, end) for each text: ``base`` and ``added``.

    Positions count characters and ends are exclusive.  NULL text has no spans.
    """
    span = "array<struct<kind: string, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<base: {span}, added: {span}>")
    def run(texts: pa.Array) -> pa.Array:
        found = [both for group in text_groups(texts) for both in find_spans(group, tagger)]
        as_rows = lambda side: pa.array(
            [[{"kind": k, "start": a, "end": b} for k, a, b in both[side]] for both in found], kind)
        return pa.StructArray.from_arrays([as_rows(0), as_rows(1)], ["base", "added"])

    return run(text)


def redact(text: Column, tagger: Tagger) -> Column:
    """Texts with every span replaced by its kind in angle brackets; NULL stays NULL."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        result = []
        for group in text_groups(texts):
            for value, (base, added) in zip(group, find_spans(group, tagger)):
                place, parts = 0, []
                for kind, start, end in sorted(base + added, key=lambda span: span[1]):
                    if start >= place:
                        parts += [value[place:start], f"<{kind}>"]
                    place = max(place, end)
                result.append("".join([*parts, value[place:]]))
        return pc.if_else(texts.is_null(), None, pa.array(result, pa.string()))

    return run(text)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", personal_data(F.col("text"), fit_tagger(documents)).alias("found")).select(
        "doc_id", "found.*")
    order = F.array(*(F.lit(kind) for kind in (*KINDS, SECRET)))
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    ordered = F.transform(
        F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"),
            s["end"].alias("end"), s["kind"].alias("kind")))), line)
    kinds = F.transform("base", lambda s: s["kind"])
    return found.select(
        "doc_id", *((F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
                    for kind in KINDS),
        F.sha2(F.array_join(F.transform("base", line), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(ordered, ",").alias("spans"))
