"""Quality rules for documents: a table of thresholds, compiled into one Spark projection.

A rule bounds a measure: the length of the text or of its words, or a share of
symbols, stop words, repeated lines or repeated word windows.  Measures and rules are
built-in column functions, so a text is judged whole in one pass over the documents,
without a shuffle or a Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in so many consecutive words that occur again in the same text count as repeated.
WINDOW_WORDS = 5

#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "have", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "das", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "dans", "de", "du", "elle", "est", "et", "la", "le", "les", "ou", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "en", "es", "los", "no", "para", "por", "se", "su", "y")


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies between ``least`` and ``most``; null means no bound."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Rules that every document must meet, whatever the table of thresholds says.
BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeats_itself", "repeated_word_share", most=0.2),
)
RULES = (
    Rule("word_length", "mean_word_chars", least=2.5, most=12),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_share", least=0.04),
    Rule("repeated_lines", "repeated_line_share", most=0.5),
)


def _words(text: Column) -> Column:
    """The text's words in order; white space separates them."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _windows(hashes: Column, length: int) -> Column:
    """A 64-bit hash of the words of each window, from the words' own hashes."""
    count = F.greatest(F.size(hashes) - (length - 1), F.lit(0))
    return F.transform(F.slice(hashes, 1, count), lambda first, i: F.xxhash64(
        first, *(F.get(hashes, i + k) for k in range(1, length))))


def _repeated_windows(windows: Column) -> Column:
    """Places of the windows that occur more than once; equal ones lie side by side when sorted."""
    def twice(ranked: Column) -> Column:
        return F.filter(ranked, lambda w, i: F.get(ranked, i - 1)["hash"].eqNullSafe(w["hash"])
                        | F.get(ranked, i + 1)["hash"].eqNullSafe(w["hash"]))

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # The one-element array gives the sorted windows a name, so that they are sorted once and not once a window.
    return F.transform(F.transform(F.array(ranked), twice)[0], lambda w: w["at"])


def _repeated_words(windows: Column, length: int) -> Column:
    """How many words lie in windows that occur more than once."""
    covered = F.flatten(F.transform(_repeated_windows(windows), lambda at: F.sequence(at, at + (length - 1))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        F.size(F.array_distinct(covered)))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _failed(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of measures breaks."""
    broken = []
    for rule in rules:
        low = F.col(rule.measure) < rule.least if rule.least is not None else F.lit(False)
        high = F.col(rule.measure) > rule.most if rule.most is not None else F.lit(False)
        broken.append(F.when(low | high, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def judge(docs: DataFrame, text: str = "text", name: str = "quality", rules: tuple[Rule, ...] = RULES,
          stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Add the struct ``name`` to every document: its measures, the rules that it breaks, and ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one), ``n_stop_words``
    and ``n_repeat_words`` (words in windows of five that occur again in the text).
    ``base_failed`` and ``failed`` name the broken rules of ``BASE_RULES`` and of ``rules``.

    A null, empty or blank text has no words and is too short.  Rows are judged one by one,
    so repeated rows get the same result, and an empty table gives an empty one.  All other
    columns pass through, whatever their names.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    capitals = [w[0].upper() + w[1:] for w in stop_words]
    split = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), whole.alias("text"),
                        _words(whole).alias("words"),
                        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"))
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    hashed = hashed.withColumn("windows", _windows(F.col("hashes"), WINDOW_WORDS))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(f"[{SYMBOLS}]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(*stop_words, *capitals))),
        "n_repeat_words": _repeated_words(F.col("windows"), WINDOW_WORDS),
    }
    shares = {
        "mean_word_chars": _share("word_chars", "n_words"),
        "symbols_per_word": _share("n_symbols", "n_words"),
        # One stop word and ten words are added, so that a short text without any doesn't fail by chance.
        "stop_word_share": (F.col("n_stop_words") + 1) / (F.col("n_words") + 10),
        "repeated_line_share": _share("n_dup_lines", "n_lines"),
        "repeated_word_share": _share("n_repeat_words", "n_words"),
    }
    measured = hashed.select("row", *(c.cast("long").alias(k) for k, c in counts.items())).withColumns(shares)
    judged = measured.withColumns({"base_failed": _failed(BASE_RULES), "failed": _failed(rules)}).withColumn(
        "kept", (F.size("base_failed") == 0) & (F.size("failed") == 0))
    return judged.select("row.*", F.struct(*counts, *shares, "base_failed", "failed", "kept").alias(name))
