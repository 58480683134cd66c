"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is compressed
with every dictionary and assigned the language with the smallest output. If the runner-up is too
close, the text is rejected as mixed-language, too short or in an unknown language.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    octet_length,
    pmod,
    xxhash64,
)

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import (
    set_default_arrow_batch_size,
    slice_text_batches,
    to_utf8_bytes,
)
from cohortrank.llm.corpus import (
    select_document_texts,
    filter_documents,
    select_and_cast,
)
from cohortrank.llm.words import ALPHANUMERIC_TABLE

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("margin", pa.float64()), ("rejected", pa.bool_())]
)

# Compress long texts in windows. Otherwise back-references within the text outweigh any dictionary.
_WINDOW_BYTES = 8 * 1024

# Zstandard stores input raw unless compression saves space. Padding makes short texts compressible.
_PADDING = b" " * 64


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the training sample and the size of the broadcast model.

    About ``documents`` texts are sampled for each of the ``languages`` most frequent labels, and
    each dictionary is capped at ``dictionary_bytes``.
    """

    documents: int = 2000
    languages: int = 256
    dictionary_bytes: int = 128 * 1024


def train_dictionaries(
    labelled: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from the words in a sample of its ``text``.

    Unlabelled rows are ignored, and labels with no words get no dictionary. Sampling is
    deterministic and independent of row order and partitioning.
    """
    rows = select_and_cast(labelled, lang="string", text="string", doc_id="bigint")
    lang_counts = rows.filter("lang IS NOT NULL").groupBy("lang").count()
    lang_counts = lang_counts.orderBy(desc("count"), "lang").limit(sampling.languages)
    sample_bucket = pmod(xxhash64("doc_id", "text"), col("count"))
    sample = rows.join(broadcast(lang_counts), "lang").filter(
        sample_bucket < sampling.documents
    )

    distinct_words = (
        r"array_distinct(regexp_extract_all(lower(text), r'[\p{L}\p{M}]{1,32}', 0))"
    )
    words = sample.select("lang", *named_columns(word=f"explode({distinct_words})"))
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    cumulative_bytes = F.sum(octet_length("word") + 1).over(frequency_window)
    top_words = (
        words.groupBy("lang", "word").count().withColumn("filled", cumulative_bytes)
    )
    # Put the most frequent words last, where matches have the shortest offsets.
    content = "listagg(word, ' ') WITHIN GROUP (ORDER BY filled DESC)"
    top_words = top_words.filter(col("filled") < sampling.dictionary_bytes)
    contents = top_words.groupBy("lang").agg(*named_columns(content=content)).collect()
    return {lang: f" {content} ".encode() for lang, content in sorted(contents)}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Return each row's ``doc_id``, predicted ``lang``, ``margin`` and ``rejected`` flag.

    The margin is the fraction of bytes (0 to 1) that the best language saves over the runner-up, or
    over a no-dictionary baseline if there is only one language. Ties are broken alphabetically and
    have margin 0. Texts that are null or have no letters are labelled ``und`` and rejected. If
    ``dictionaries`` is empty, all texts are ``und``, but those with letters are not rejected.
    """
    classify = _make_classifier_udf(docs.sparkSession, dictionaries, min_margin)
    predictions = select_document_texts(docs).select(
        "doc_id", classify(col("text")).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all columns."""
    prediction = _make_classifier_udf(docs.sparkSession, dictionaries, min_margin)(
        col("text").cast("string")
    )
    return filter_documents(docs, lambda df: df.filter(~prediction["rejected"]))


def _make_classifier_udf(
    spark: SparkSession, dictionaries: dict[str, bytes], min_margin: float
) -> Callable[[Column], Column]:
    set_default_arrow_batch_size(spark)
    broadcast_dictionaries = spark.sparkContext.broadcast(dictionaries)

    @arrow_udf("struct<lang: string, margin: double, rejected: boolean>")
    def classify(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value, min_margin)
        for texts in text_batches:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            predictions = [
                prediction
                for batch in slices
                for prediction in classifier.judge(batch["text"])
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    return classify


class _Classifier:
    """Per-task language classifier with one compressor per language."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float) -> None:
        self._min_margin = min_margin
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._baseline = _build_compressor(_PADDING)

    def judge(self, texts: pa.Array) -> Iterator[tuple[str, float, bool]]:
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        for text, has_letter in zip(to_utf8_bytes(pc.utf8_lower(texts)), has_letters):
            if has_letter and self._compressors:
                lang, margin = self._best(
                    b" ".join(text.translate(ALPHANUMERIC_TABLE).split())
                )
                yield lang, margin, margin < self._min_margin
            else:
                yield UNDETERMINED, 0.0, not has_letter

    def _best(self, text: bytes) -> tuple[str, float]:
        step = math.ceil(len(text) / math.ceil(len(text) / _WINDOW_BYTES))
        windows = [
            b" " + text[start : start + step] + _PADDING
            for start in range(0, len(text), step)
        ]

        def measure_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(window)) for window in windows)

        (best_size, lang), *others = sorted(
            (measure_size(c), lang) for lang, c in self._compressors.items()
        )
        runner_up_size = others[0][0] if others else measure_size(self._baseline)
        return lang, max(1 - best_size / runner_up_size, 0.0)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Faster strategies skip the short, word-length matches that classification relies on.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=2,
        hash_log=16,
        chain_log=16,
        window_log=max(18, len(content).bit_length()),
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
