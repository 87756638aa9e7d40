"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words, with the most
frequent last, where back-references are cheapest. A text is assigned the language whose dictionary
compresses it best. The prediction is rejected if the margin over the runner-up is too small.
"""

import functools
import string
from collections.abc import Callable
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.frames import create_small_df
from txnrisk.functions.draws import uniform
from txnrisk.llm.tasks import map_columns, vectorize_row_function

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
DICTIONARY_WORDS = 12_000
MAX_LANGUAGES = 500
MIN_MARGIN = 0.01

_MAX_WORD_LENGTH = 24
_COMPRESSION_LEVEL = 6
# Compress each window independently; otherwise a long text would act as its own dictionary.
_WINDOW_BYTES = 4096
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
# Without padding, Zstandard stores very short texts uncompressed regardless of the dictionary.
_PADDING = bytes(32)
# The margin at which the score is 0.5.
_HALF_SCORE_MARGIN = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their dictionaries, in descending order of training document count."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]


def fit_languages(
    labelled_docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    dictionary_words: int = DICTIONARY_WORDS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from at most ``sample_per_language`` distinct texts.

    Rows with a null ``lang`` or ``text`` are ignored. Sampling is deterministic and depends only on
    the texts. Model size is bounded by ``dictionary_words`` and ``max_languages``; exceeding
    ``max_languages`` raises ``ValueError``.
    """
    valid_docs = (
        labelled_docs.select("lang", "text")
        .dropna()
        .withColumn("digest", F.xxhash64("text"))
    )
    text_counts = valid_docs.groupBy("lang").agg(
        F.count_distinct("digest").alias("texts")
    )
    languages = text_counts.orderBy(F.desc("texts"), "lang").take(max_languages + 1)
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")

    # Downsample to about twice the sample size first to keep each window partition small.
    rates = [
        {"lang": lang, "rate": 2 * sample_per_language / count}
        for lang, count in languages
    ]
    rate_table = create_small_df(
        labelled_docs.sparkSession, rates, "lang string, rate double"
    )
    sample_window = Window.partitionBy("lang").orderBy("digest")
    sample = (
        valid_docs.join(F.broadcast(rate_table), "lang")
        .filter(uniform("digest", "language sample") < F.col("rate"))
        .dropDuplicates(["lang", "digest"])
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= sample_per_language)
    )
    words = map_columns(
        sample,
        ["lang"],
        ["text"],
        "words array<string>",
        lambda: vectorize_row_function(_distinct_words),
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")), asc=False)
    dictionaries = dict(
        words.select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= dictionary_words)
        .groupBy("lang")
        .agg(F.array_join(ranked_words["word"], " "))
        .collect()
    )
    labels = tuple(lang for lang, _ in languages if lang in dictionaries)
    return LanguageModel(
        labels, tuple(f" {dictionaries[lang]} ".encode() for lang in labels)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each document, without a shuffle.

    Returns the ``keep`` columns plus ``lang_pred``, ``score``, ``margin`` and ``rejected``.

    The margin is the fraction of bytes the best dictionary saves over the second best, across the
    whole text; the score increases with it from 0 towards 1. Rows below ``min_margin`` are flagged
    as rejected but keep their prediction. Ties are broken by language order in the model. If a text
    is null or has no letters, or the model is empty, the row is labelled 'und', scored 0 and
    rejected. Rows with null or duplicate ids are processed normally.
    """
    predictions = map_columns(
        docs,
        keep,
        ["text"],
        "lang_pred string, margin double",
        lambda: vectorize_row_function(_load_classifier(model)),
    )
    margin = F.col("margin")
    return predictions.select(
        *keep,
        "lang_pred",
        (margin / (margin + _HALF_SCORE_MARGIN)).alias("score"),
        "margin",
        ((margin < min_margin) | (F.col("lang_pred") == UNDETERMINED)).alias(
            "rejected"
        ),
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, remove ASCII punctuation and digits, and collapse whitespace."""
    return b" ".join(text.lower().encode().translate(None, _IGNORED_BYTES).split())


def _distinct_words(text: str) -> tuple[list[str]]:
    """Return the distinct words, chunking long ones to support scripts written without spaces."""
    words = set(_normalize_text(text).decode().split())
    step = _MAX_WORD_LENGTH
    return (
        list({word[i : i + step] for word in words for i in range(0, len(word), step)}),
    )


@functools.lru_cache(maxsize=1)
def _load_classifier(model: LanguageModel) -> Callable[[str | None], tuple[str, float]]:
    compressors = [_make_compressor(content) for content in model.dictionaries]

    def classify(text: str | None) -> tuple[str, float]:
        if not compressors or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        if len(compressors) == 1:
            return model.languages[0], 1.0
        normalized = b" %b " % _normalize_text(text)
        starts = range(0, len(normalized), _WINDOW_BYTES)
        windows = [
            normalized[start : start + _WINDOW_BYTES] + _PADDING for start in starts
        ]
        sizes = [
            sum(map(len, map(compressor.compress, windows)))
            for compressor in compressors
        ]
        best_size, second_best_size, *_ = sorted(sizes)
        return model.languages[sizes.index(best_size)], 1 - best_size / second_best_size

    return classify


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_WINDOW_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
