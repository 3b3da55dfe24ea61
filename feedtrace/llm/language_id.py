"""Hierarchical language identification with linear support vector machines (SVMs).

Each text is represented by its hashed byte n-gram counts. The language family is predicted first, then one-vs-one
classifiers choose a language within that family, so each only has to distinguish two closely related languages. Each
classifier is trained in its own task on a bounded sample. Prediction uses the full text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from feedtrace.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    sliced_udf,
    iter_slices,
    unpack_binary,
)
from feedtrace.workspace import materialize, scratch_space

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 14
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
# Limit slices to 128 rows, since each row becomes a dense vector.
_SLICE_OPTIONS = {"size": 2**18, "row_cost": 2**11}
# The model is serialised with every task. This limit caps its weights at 128 MB.
_MAX_CLASSIFIERS = 2048
# Augment each sampled text with excerpts of these word counts, since short texts have a different feature distribution.
_EXCERPT_WORDS = (1, 2, 4, 12)
_PENALTY, _EPOCHS = 2.0, 8
# Slope of the logistic function that maps a margin to a score; a margin of 1 scores 0.98.
_SCORE_SLOPE = 4.0
_LETTER = r"\p{L}"
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector of square-rooted n-gram frequencies per text, ignoring case and ASCII non-letters."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = unpack_binary(pc.binary_join_element_wise("", lowercased, "", " "))
    data = _LETTER_OR_SPACE.take(data)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= data[:-1] != ord(" ")
    keep_mask[offsets[:-1]] = True
    data = data[keep_mask]
    row_base = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, np.diff(offsets))[
        keep_mask
    ]

    counts = np.zeros(len(texts) * _NUM_FEATURES, np.int32)
    ngrams = np.zeros(len(data) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | data[shift:]
        is_same_text = (row_base[shift:] == row_base[: len(ngrams)]).astype(np.int32)
        np.add.at(
            counts,
            row_base[shift:] + (ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS),
            is_same_text,
        )
    count_matrix = counts.reshape(-1, _NUM_FEATURES).astype(np.float32)
    return np.sqrt(count_matrix / count_matrix.sum(axis=1, keepdims=True))


def _classifier_label_splits(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return each classifier's (positive, negative) labels: one-vs-rest per family, then one-vs-one within each."""
    languages = [language for family in families for language in family]
    one_vs_rest = [
        (family, [language for language in languages if language not in family])
        for family in families
    ]
    return one_vs_rest + [
        ([left], [right])
        for family in families
        for left, right in combinations(family, 2)
    ]


def _vote(margins: np.ndarray, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and minimum margin of the language with the most votes, breaking ties by that margin."""
    margin_matrix = np.full((len(margins), n_languages, n_languages), np.inf)
    left, right = np.triu_indices(n_languages, 1)
    margin_matrix[:, left, right], margin_matrix[:, right, left] = margins, -margins
    min_margins = margin_matrix.min(axis=2)
    best_index = ((margin_matrix > 0).sum(axis=2) + np.tanh(min_margins) / 3).argmax(
        axis=1
    )
    return best_index, min_margins[np.arange(len(best_index)), best_index]


def _margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_SCORE_SLOPE * margins.astype(np.float64) / 2)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with language labels grouped by family and one row of ``weights`` per classifier."""

    families: list[list[str]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            has_letter = (
                pc.match_substring_regex(texts, _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            # Unlike matmul, einsum rounds a row's margins the same way regardless of the other rows in its slice.
            margins = np.einsum("tf,mf->tm", _extract_features(texts), self.weights)
            pair_counts = [
                len(family) * (len(family) - 1) // 2 for family in self.families
            ]
            family_margins, *pair_margins = np.split(
                margins,
                len(self.families) + lengths_to_offsets(pair_counts)[:-1],
                axis=1,
            )
            for index, family in enumerate(self.families):
                mask = has_letter & (family_margins.argmax(axis=1) == index)
                best_index, margin = _vote(pair_margins[index][mask], len(family))
                languages[mask] = np.array(family, object)[best_index]
                scores[mask] = _margin_to_confidence(
                    family_margins[mask, index]
                ) * _margin_to_confidence(margin)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def _stratified_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample texts deterministically by hash, capping each language at an equal share of ``max_rows``."""
    rows = labelled.select(
        "lang", make_valid_utf8("text").alias("text"), xxhash64("text").alias("draw")
    )
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    counts = (
        rows.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(_MAX_CLASSIFIERS + 1)
        .collect()
    )
    if len(counts) > min(max_rows, _MAX_CLASSIFIERS):
        raise ValueError(
            "There are more languages than a model of this size can learn."
        )
    quota = max_rows // max(len(counts), 1)
    # Pre-sample about twice the quota so the window sorts few rows, however frequent a language or text is.
    fractions = create_map(
        *(
            lit(value)
            for language, count in counts
            for value in (language, 2 * quota / count)
        )
    )
    fraction = fractions.cast("map<string, double>")[col("lang")]
    sampled = rows.filter(pmod("draw", lit(2**52)) / 2**52 < fraction).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        sampled.withColumn("place", row_number)
        .filter(col("place") <= quota)
        .drop("place")
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sparse feature vectors for each sampled text and its excerpts."""
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            words = row["text"].split()
            starts = np.random.default_rng(row["draw"] % 2**64).integers(
                len(words), size=len(_EXCERPT_WORDS)
            )
            excerpts = [
                " ".join(words[start : start + n])
                for start, n in zip(starts, _EXCERPT_WORDS, strict=True)
            ]
            examples += [
                row | {"part": part, "text": text}
                for part, text in enumerate([row["text"], *excerpts])
            ]
        augmented = pa.RecordBatch.from_pylist(examples)
        for rows in iter_slices(augmented, augmented["text"], **_SLICE_OPTIONS):
            features = _extract_features(rows["text"])
            offsets = lengths_to_offsets(np.count_nonzero(features, axis=1))
            indices = np.nonzero(features)[1].astype(np.uint16)
            values = features[features > 0]
            sparse_columns = {
                "places": pack_binary(indices, offsets),
                "values": pack_binary(values, offsets),
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("lang", "draw", "part")} | sparse_columns
            )


def _train_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [(name, "ascending") for name in ("draw", "part", "lang")]
    ).to_numpy()
    indices = [
        np.frombuffer(value.as_buffer(), np.uint16) for value in examples["places"]
    ]
    values = [
        np.frombuffer(value.as_buffer(), np.float32) for value in examples["values"]
    ]
    signs = examples["sign"].to_pylist()
    diagonal_term = 1 / (2 * _PENALTY)
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(order)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(order).tolist():
            gradient = (
                signs[row] * float(weights.take(indices[row]) @ values[row])
                - 1
                + diagonal_term * duals[row]
            )
            if step := max(-gradient / (1 + diagonal_term), -duals[row]):
                duals[row] += step
                weights[indices[row]] += step * signs[row] * values[row]
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def train(
    labelled: DataFrame,
    max_rows: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a language identifier on a sample of at most ``max_rows`` rows with ``text`` and ``lang`` columns.

    Rows with a null label or no letters are ignored, and texts are deduplicated within each label. If no usable rows
    remain, the model is empty.
    """
    spark = labelled.sparkSession
    family_by_language = {
        language: tuple(family) for family in families.values() for language in family
    }
    with scratch_space(spark):
        sample = materialize(_stratified_sample(labelled, max_rows))
        languages_by_family: dict[tuple[str, ...], list[str]] = {}
        for (language,) in sorted(sample.select("lang").distinct().collect()):
            languages_by_family.setdefault(
                family_by_language.get(language, (language,)), []
            ).append(language)
        label_splits = _classifier_label_splits(list(languages_by_family.values()))
        if len(label_splits) > _MAX_CLASSIFIERS:
            raise ValueError(
                "There are more pairs of related languages than a model can hold."
            )
        label_signs = [
            (classifier_id, language, sign)
            for classifier_id, label_split in enumerate(label_splits)
            for sign, languages in zip((1, -1), label_split, strict=True)
            for language in languages
        ]
        classifiers = (
            sample.mapInArrow(
                _build_training_examples,
                "lang string, draw long, part long, places binary, values binary",
            )
            .join(
                broadcast(
                    spark.createDataFrame(
                        label_signs, "machine int, lang string, sign int"
                    )
                ),
                "lang",
            )
            .groupBy("machine")
            .applyInArrow(_train_linear_svm, "machine int, weights binary")
        )
        weights = b"".join(row.weights for row in sorted(classifiers.collect()))
    return LanguageModel(
        list(languages_by_family.values()),
        np.frombuffer(weights, np.float32).reshape(-1, _NUM_FEATURES),
    )


def _predict_language(model: LanguageModel) -> Column:
    return sliced_udf(
        lambda: model.predict, "lang_pred string, score double", **_SLICE_OPTIONS
    )(make_valid_utf8("text"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 to every row, based only on its ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Exact ties go
    to the label that sorts first. Existing columns with either name are overwritten.
    """
    predictions = docs.withColumn("lang_pred", _predict_language(model))
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text has a letter and scores at least ``min_score``. An empty model skips the score check."""
    with_letters = docs.filter(col("text").rlike(_LETTER))
    return (
        with_letters.filter(_predict_language(model)["score"] >= min_score)
        if model.families
        else with_letters
    )
