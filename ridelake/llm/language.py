"""Language identification by compression.

A text is compressed once with each language's dictionary, a stretch of raw text in that
language. The dictionary that gives the smallest output names the language; where two come
out nearly alike the answer is marked as rejected.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import fold, once, read, unused_name

#: Bytes of raw text in a language's dictionary, and of a text from which it takes them.
DICTIONARY_BYTES = 1 << 16
PIECE_BYTES = 2_000
SAMPLE_DOCS = 400
#: Bytes compressed at a time, so that the dictionary counts throughout a long text.
BLOCK_BYTES = 2_048
LEVEL = 5
#: Share of the output by which the best dictionary must beat the next.
MARGIN = 0.005
UNKNOWN = "und"
#: ASCII characters other than letters and the apostrophe become blanks.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() or b == 0x27 else 0x20 for b in range(256))


def plain(text: str) -> bytes:
    """The words of a text in small letters; a word repeated at once counts once."""
    return b" ".join(word for word, _ in groupby(text.lower().encode().translate(LETTERS).split()))


def learn_dictionaries(docs: DataFrame, keep: Column | None = None) -> dict[str, bytes]:
    """Raw-content dictionaries by language, from at most ``SAMPLE_DOCS`` labelled texts each.

    The texts are those with the smallest hash of their id, so the choice doesn't depend on
    the order of rows; copies of a text count once. Texts without a letter are left out.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if keep is not None:
        rows = rows.where(keep)
    piece = F.substring("text", 1, PIECE_BYTES)
    entry = F.struct(F.xxhash64("doc_id").alias("h"), piece.alias("piece"))
    few = F.slice(F.sort_array(F.collect_set("entry")), 1, SAMPLE_DOCS)
    # The first grouping thins each language to a bounded number of buckets before texts meet.
    thin = rows.select("lang", entry.alias("entry"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SAMPLE_DOCS)).alias("b"))
    thin = thin.groupBy("lang", "b").agg(F.min("entry").alias("entry"), F.count("*").alias("n"))
    found = thin.groupBy("lang").agg(F.sum("n").alias("n"), few.alias("pieces")).orderBy(F.desc("n"), "lang").collect()
    return {
        row["lang"]: b" ".join(dict.fromkeys(plain(x["piece"]) for x in row["pieces"]))[:DICTIONARY_BYTES]
        for row in found
    }


class Compressors:
    """One compressor for each dictionary, with the dictionary digested once."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = list(dictionaries)
        self.each = []
        for raw in dictionaries.values():
            digest = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            digest.precompute_compress(level=LEVEL)
            self.each.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=digest, write_checksum=False, write_content_size=False, write_dict_id=False,
            ))

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes of the whole text under each dictionary."""
        raw = plain(text)
        blocks = [raw[k : k + BLOCK_BYTES] for k in range(0, len(raw), BLOCK_BYTES)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self.each], float)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A null text or one without a letter gets ``und``, 0 and rejected, as does every text when
    there is no dictionary. Equal sizes go to the language with more labelled texts, rejected.
    """
    name = unused_name(docs, "_language")

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def classify(texts: pa.Array) -> pa.Array:
        compressors = Compressors(dictionaries)
        langs, scores, rejected = [], [], []
        for x in texts:
            value = x.as_py()
            if not compressors.names or not value or not any(map(str.isalpha, value)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                rejected.append(True)
                continue
            sizes = compressors.sizes(value)
            order = np.argsort(sizes, kind="stable")
            best = sizes[order[0]]
            lead = 1.0 if len(order) == 1 else (sizes[order[1]] - best) / sizes[order[1]]
            langs.append(compressors.names[order[0]])
            scores.append(float(lead / (lead + margin)) if lead + margin else 0.0)
            rejected.append(bool(lead < margin))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            names=["lang", "score", "rejected"],
        )

    found = F.col(name)
    return docs.withColumn(name, once(classify)(F.col(text))).withColumns(
        {"lang_pred": found.lang, "score": found.score, "rejected": found.rejected}
    ).drop(name)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the ids is held out of the dictionaries."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    dictionaries = learn_dictionaries(docs, ~held_out)
    return identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
