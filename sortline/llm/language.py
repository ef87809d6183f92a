"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams of one to three letters, in
order. A document is compared by its own list: each of its n-grams adds how far its
place is from the place in the profile, or the full profile length where the profile
lacks it. The language with the smallest sum wins.

A word keeps one blank at either side, so that beginnings and ends of words count as
n-grams; anything but letters separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortline.llm.points import CHUNK, chunks, code_points, column_texts, table
from sortline.llm.rows import ROW, pack, unpack
from sortline.session import ship_package

UNKNOWN = "und"
PROFILE_LENGTH = 400
BLANK = 32


def ngram_codes(text: str) -> np.ndarray:
    """The text's n-grams of one to three characters, each as one integer.

    21 bits hold a character, so codes of different n-grams differ.
    """
    points, _ = code_points([text.lower() + " "])
    letter = table(str.isalpha)[points]
    # The first other character after a word stays, as its blank.
    ends_word = ~letter & np.concatenate([[False], letter[:-1]])
    points = np.where(letter, points, BLANK)[letter | ends_word].astype(np.int64)
    points = np.concatenate([[BLANK], points])
    two = (points[:-1] << 21) | points[1:]
    three = (two[:-1] << 21) | points[2:]
    return np.concatenate([points[points != BLANK], two, three])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram of the text, sorted, with its count; long texts are counted in pieces."""
    pieces = [np.unique(ngram_codes(text[i : i + CHUNK]), return_counts=True) for i in range(0, len(text) or 1, CHUNK)]
    if len(pieces) == 1:
        return pieces[0]
    found, at = np.unique(np.concatenate([p[0] for p in pieces]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([p[1] for p in pieces])).astype(np.int64)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each n-gram by language, summed over pieces of the input."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, texts in chunks(column_texts(batch, "text")):
            own = langs[first : first + len(texts)]
            for lang in sorted(set(own)):
                joined = " ".join(t for t, of in zip(texts, own) if of == lang)
                found, counts = ngram_counts(joined)
                yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "ngram": found, "n": counts})


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Ranked n-grams of each language, from all rows with a text and a language.

    Counts come from the whole input. What reaches the driver is 400 n-grams for
    each language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = (
        rows.where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE_LENGTH).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return {lang: np.array(ngrams) for lang, ngrams in profiles.items()}


def closest(text: str, langs: list[str], known: np.ndarray, places: np.ndarray) -> tuple[str, float]:
    """The language with the smallest out-of-place distance, and its score.

    ``places`` has a row for each n-gram in ``known`` (sorted) and a column for each
    language. The score is 1 less the distance as a share of the largest possible one.
    """
    found, counts = ngram_counts(text)
    if not langs or len(found) == 0:
        return UNKNOWN, 0.0
    own = found[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    theirs = np.where((known[at] == own)[:, None], places[at], -1)
    apart = np.abs(theirs - np.arange(len(own))[:, None])
    distance = np.where(theirs < 0, PROFILE_LENGTH, apart).sum(axis=0)
    best = int(np.argmin(distance))
    return langs[best], 1.0 - float(distance[best]) / (PROFILE_LENGTH * len(own))


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Each row, packed, with ``lang_pred`` and its ``score`` from 0 to 1.

    A null text and one without a letter are ``und`` with score 0, as is every text
    if there are no profiles. Equal distances go to the language first by name.
    """
    ship_package(docs.sparkSession)
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs] or [np.array([0])]))
    places = np.full((len(known), len(langs)), -1)
    for i, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([closest(t or "", langs, known, places) for t in texts], columns=["lang", "score"])

    return (
        pack(docs, text=F.col(text_col))
        .withColumn("guess", guess("text"))
        .select(ROW, F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
    )


def recognised(docs: DataFrame, least_score: float = 0.1, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows in a language that the table's own labelled rows teach.

    Rows whose text has no letter go, and those that score below ``least_score``
    with every language. If no row is labelled there is nothing to compare with,
    and all rows with a letter stay.
    """
    profiles = fit_profiles(docs, text_col, lang_col)
    if not profiles:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    known = F.col("lang_pred") != UNKNOWN
    return unpack(predict_language(docs, profiles, text_col).where(known & (F.col("score") >= least_score)))
