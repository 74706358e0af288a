"""Language identification by compression.

A text is compressed with one zstandard dictionary for each language, whose
content is raw sample text of that language.  The language whose dictionary
gives the smallest result is chosen.  Where that result is hardly smaller than the
runner-up and than the text compressed without a dictionary, the text is in none of
the languages, and the choice is marked as rejected.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Documents sampled for each language's dictionary, and the characters taken from each.
SAMPLE_DOCUMENTS = 128
SAMPLE_CHARACTERS = 1000
#: Texts are compressed in pieces, so that a long text is judged by the dictionaries throughout.
PIECE_BYTES = 4096
#: Least sum of the savings against the runner-up and against no dictionary, as shares of their sizes.
#: Chosen on 7,338 labelled texts, with each of four languages left out in turn: 93 to 95% of texts in the
#: language left out are below, and 0.1% of those in a language that was learned.
LEAST_SAVING = 0.03
#: A text of fewer bytes says too little for a small saving to mean a foreign language.
LEAST_EVIDENCE = 200

#: ASCII letters and all bytes of other letters stay; digits, signs and white space become spaces.
_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def learn_dictionaries(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """Sample text of every language in ``labelled``, which reaches the driver in bounded size.

    At most ``sample_documents`` documents of each language are taken, those with
    the smallest key hash in each of as many hash classes, so the sample does not
    depend on how rows are stored.  Rows without language or text are not used.
    Languages come in order of their number of documents.
    """
    hashed = F.xxhash64(key)
    chosen = (labelled.where(F.col(lang).isNotNull())
              .groupBy(F.col(lang).alias("lang"), F.pmod(hashed, F.lit(sample_documents)).alias("slot"))
              .agg(F.min(hashed).alias("hash"), F.count("*").alias("documents")).collect())
    if not chosen:
        return {}
    documents: dict[str, int] = {}
    for row in chosen:
        documents[row["lang"]] = documents.get(row["lang"], 0) + row["documents"]
    middle = F.greatest(F.lit(1), F.floor((F.length(text) - SAMPLE_CHARACTERS) / 2) + 1).cast("int")
    rows = (labelled.where(hashed.isin(sorted({r["hash"] for r in chosen})) & F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.col(lang).alias("lang"), F.substring(text, middle, F.lit(SAMPLE_CHARACTERS)).alias("sample"))
            .distinct().orderBy("lang", "sample").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["sample"])
    return {name: letters("\n".join(samples[name][:sample_documents]))
            for name in sorted(samples, key=lambda name: (-documents[name], name))}


def letters(text: str) -> bytes:
    """The text's words in lower case with single spaces, without digits and signs, as UTF-8."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())


@functools.lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    """One for each dictionary, and one without."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=16, chain_log=16, search_log=3, min_match=4,
        strategy=zstandard.STRATEGY_GREEDY, write_checksum=False, write_content_size=False)
    found = []
    for _, sample in dictionaries:
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=settings)
        found.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings))
    return [*found, zstandard.ZstdCompressor(compression_params=settings)]


def compressed_sizes(data: bytes, dictionaries: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Size of the whole text under each dictionary, and last without one."""
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return np.array([sum(len(c.compress(p)) for p in pieces) for c in _compressors(dictionaries)], np.int64)


def identify(text: Column, dictionaries: dict[str, bytes], least_saving: float = LEAST_SAVING) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each text.

    ``score`` is the saving against the runner-up as a share of the runner-up's
    size, from 0 to 1, and 1 where only one language was learned.  ``rejected`` is
    set where the saving against the runner-up, if any, and that against no dictionary
    add up to less than ``least_saving`` although the text is long enough to tell.  A
    null text, or one without letters, is undetermined with score 0 and rejected, as is every text when no language was learned.  Ties go to the language
    that comes first in ``dictionaries``.
    """
    learned = tuple(dictionaries.items())

    def classify(texts: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        for value in (t.as_py() for t in texts):  # one text at a time, as a batch of them takes much memory
            if not learned or value is None or not any(map(str.isalpha, value)):
                langs.append(UNDETERMINED), scores.append(0.0), rejected.append(True)
                continue
            data = letters(value)
            *sizes, plain = compressed_sizes(data, learned)
            order = np.argsort(sizes, kind="stable")
            best = sizes[order[0]]
            margin = 1.0 - best / sizes[order[1]] if len(order) > 1 else 0.0
            langs.append(learned[order[0]][0]), scores.append(float(margin) if len(order) > 1 else 1.0)
            rejected.append(bool(margin + 1.0 - best / plain < least_saving and len(data) >= LEAST_EVIDENCE))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            names=["lang", "score", "rejected"])

    return F.arrow_udf(classify, "lang string, score double, rejected boolean")(text)
