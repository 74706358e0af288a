"""Finding passwords, tokens and keys in whole texts.

Three patterns find secrets of a known form: values assigned to telling names,
access key ids, and long hexadecimal strings.  Strings of no known form are
judged by two character Markov models, one of random strings and one of ordinary
identifiers: a string whose log-likelihood ratio favours the random model is
reported too.  Both models are trained from labelled samples.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "markov")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEXADECIMAL = 6, 20, 24
#: Matches of ``[0-9a-f]+`` that are long enough: a run of these characters matches as a whole.
_LONG_HEXADECIMAL = re.compile(r"[0-9a-f]{%d,}" % LEAST_HEXADECIMAL)

#: Strings without a known form are judged from this length on, if they mix letters and digits.
LEAST_JUDGED = 20
_JUDGED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{%d,}={0,2}"
                     % LEAST_JUDGED)
#: Least mean log-likelihood ratio a character, in nats, for a string to count as random.
LEAST_RATIO = 0.9
#: Documents, and identifiers from each, that serve as labelled samples of ordinary strings.
SAMPLE_DOCUMENTS = 400
SAMPLE_IDENTIFIERS = 200
RANDOM_STRINGS = 4000

Models = np.ndarray


def random_strings(count: int = RANDOM_STRINGS) -> list[str]:
    """Reproducible strings in the alphabets that keys use, as the labelled samples of secrets."""
    found = []
    for i in range(count):
        digest = hashlib.sha256(b"sample %d" % i).digest()
        found.append((base64.b64encode(digest).decode().rstrip("="), base64.urlsafe_b64encode(digest).decode().rstrip("="),
                      base64.b32encode(digest).decode().rstrip("="), digest.hex(), digest.hex().upper())[i % 5])
    return found


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    return np.where(codes < 128, codes, 63)


def train_models(labelled: Iterable[tuple[str, bool]]) -> Models:
    """Log-likelihood ratios of character pairs, from strings labelled random or ordinary.

    Each label's counts are smoothed by one for each pair, so a model without
    samples is uniform.
    """
    counts = np.ones((2, 128, 128))
    for text, is_random in labelled:
        codes = _classes(text)
        np.add.at(counts[int(is_random)], (codes[:-1], codes[1:]), 1)
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return logs[1] - logs[0]


def learn_models(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Models:
    """Train on reproducible random strings and on identifiers from a bounded sample of ``docs``.

    The sample has at most ``SAMPLE_DOCUMENTS`` documents, chosen by key hash, and
    ``SAMPLE_IDENTIFIERS`` words from each.  Words that may be secrets themselves are left out.
    """
    hashed = F.xxhash64(key)
    chosen = [r["hash"] for r in docs.groupBy(F.pmod(hashed, F.lit(SAMPLE_DOCUMENTS)).alias("slot"))
              .agg(F.min(hashed).alias("hash")).collect()]
    words = F.slice(F.regexp_extract_all(text, F.lit(r"([A-Za-z0-9+/_-]{4,})"), 1), 1, SAMPLE_IDENTIFIERS)
    rows = docs.where(hashed.isin(chosen)).select(words.alias("words")).limit(2 * SAMPLE_DOCUMENTS).collect() \
        if chosen else []
    ordinary = [w for r in rows for w in r["words"] or ()
                if not (_JUDGED.search(w) or _LONG_HEXADECIMAL.search(w) or ACCESS_KEY.search(w))]
    return train_models([*((w, False) for w in ordinary), *((w, True) for w in random_strings())])


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three patterns' matches, each kind without overlaps, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in _LONG_HEXADECIMAL.finditer(text)]
    return sorted(found)


def random_spans(text: str, models: Models) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings that look random under the character models."""
    found = []
    for match in _JUDGED.finditer(text):
        codes = _classes(match[0])
        if models[codes[:-1], codes[1:]].mean() >= LEAST_RATIO:
            found.append((match.start(), 3, match.end()))
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(text: Column, models: Models) -> Column:
    """A struct with the spans of each text and their digests.

    ``base`` and ``spans`` list ``kind:start:end`` in code points, end exclusive, by
    start and then kind: ``base`` the patterns' spans, ``spans`` those of the
    character models too, where they overlap no pattern's span.  ``n_assign``,
    ``n_access`` and ``n_hex`` count the patterns' spans, and ``redacted`` is the text
    with every span replaced by ``[secret]``.  A null text has no spans and stays null.
    """
    def scan(texts: pa.Array) -> pa.Array:
        counts, bases, spans, redacted = [], [], [], []
        for value in (t.as_py() for t in texts):
            base = pattern_spans(value or "")
            more = [s for s in random_spans(value or "", models) if not any(s[0] < b[2] and b[0] < s[2] for b in base)]
            every = sorted(base + more)
            counts.append([sum(kind == k for _, kind, _ in base) for k in range(3)])
            bases.append(_listed(base)), spans.append(_listed(every)), redacted.append(_redact(value, every))
        columns = np.array(counts, np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays(
            [*(pa.array(columns[:, k]) for k in range(3)), pa.array(bases, pa.string()), pa.array(spans, pa.string()),
             pa.array(redacted, pa.string())],
            names=["n_assign", "n_access", "n_hex", "base", "spans", "redacted"])

    return F.arrow_udf(scan, "n_assign long, n_access long, n_hex long, base string, spans string, redacted string")(text)


def _redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    if not spans:
        return text
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
