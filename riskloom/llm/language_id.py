"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest per-character cross-entropy. Held-out labelled texts
are used to calibrate the softmax that converts cross-entropies to probabilities, and the outlier thresholds above
which a text is rejected as not belonging to any known language.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import double_array, string_array
from riskloom.functions.randomness import SEED, seeded_hash
from riskloom.llm.documents import let, text_or_empty
from riskloom.llm.kernels import (
    broadcast_with_code,
    chunk_slices,
    decode_texts,
    chunked_udf,
)
from riskloom.llm.kneser_ney import (
    NgramTable,
    extract_char_ngrams,
    cross_entropies,
    fit_kneser_ney,
)
from riskloom.operators.spread import N_ROWS, lookup_join
from riskloom.workspace import checkpoint

UNDETERMINED = "und"

# The misfit score scales with the square root of text length, but even long texts can have an atypical style, so the
# length used for rejection is capped at this value.
MISFIT_CHAR_CAP = 400
CALIBRATION_MODULUS = 5
MIN_CALIBRATION_TEXTS = 20
SHARPNESS_GRID = tuple(2 ** (step / 2) for step in range(-8, 9))

_NGRAM_TABLE_FIELDS = tuple(field.name for field in dataclasses.fields(NgramTable))
_NGRAM_TABLE_SCHEMA = (
    "lang string, length long, gram_keys array<long>, discounted array<double>,"
    " context_keys array<long>, backoff array<double>"
)


@dataclass(frozen=True)
class LanguageModels:
    """Fitted language models and calibration parameters. Each tuple holds one value per language."""

    languages: tuple[str, ...]
    order: int
    models: Broadcast
    sharpness: float
    usual_entropy: tuple[float, ...]
    max_misfit: tuple[float, ...]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` columns.

        Predictions use only the text, without truncation. ``score`` is the probability of ``lang_pred`` among the
        trained languages; ties go to the first language in code point order. ``rejected`` flags texts that fit even
        the best language poorly. If the text is null or has no letters, or no languages were trained, the row is
        labelled ``und`` with score 0 and rejected.
        """

        def classify(stats: Column) -> Column:
            min_entropy = F.when(stats["has_letter"], F.array_min(stats["entropies"]))
            best_index = (
                F.array_position(stats["entropies"], min_entropy).cast("int") - 1
            )
            misfit = _misfit_score(
                stats, min_entropy, F.get(double_array(self.usual_entropy), best_index)
            )
            return F.struct(
                F.coalesce(
                    F.get(string_array(self.languages), best_index), F.lit(UNDETERMINED)
                ).alias("lang_pred"),
                F.coalesce(
                    _softmax_probability(stats, min_entropy, F.lit(self.sharpness)),
                    F.lit(0.0),
                ).alias("score"),
                min_entropy.alias("cross_entropy"),
                F.coalesce(
                    misfit > F.get(double_array(self.max_misfit), best_index),
                    F.lit(True),
                ).alias("rejected"),
            )

        base_df = docs.drop("lang_pred", "score", "cross_entropy", "rejected")
        return base_df.select(
            "*", F.inline(F.transform(F.array(self.measure(text_or_empty())), classify))
        )

    def measure(self, text: Column) -> Column:
        """Return a struct of per-language ``entropies``, ``n_chars`` after normalization, and ``has_letter``."""
        models, order = self.models, self.order

        def measure_chunk(texts: pa.Array) -> pa.Array:
            ngrams = extract_char_ngrams(decode_texts(texts), order)
            entropies = pa.array(
                cross_entropies(models.value, ngrams).tolist(), pa.list_(pa.float64())
            )
            columns = [
                entropies,
                pa.array(np.diff(ngrams.offsets)),
                pa.array(ngrams.has_letter),
            ]
            return pa.StructArray.from_arrays(
                columns, ["entropies", "n_chars", "has_letter"]
            )

        return chunked_udf(
            measure_chunk, "entropies array<double>, n_chars long, has_letter boolean"
        )(text)


def fit_language_models(
    labelled_df: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 << 20,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.01,
    seed: int = SEED,
) -> LanguageModels:
    """Fit a model for every non-null ``lang`` with at least one ``text`` containing a letter.

    Each language uses a deduplicated random sample of whole texts, up to roughly ``sample_bytes``. A fifth of the
    sample is held out to calibrate a threshold targeting ``false_rejection_rate`` on that language's texts; languages
    with too few held-out texts reject nothing. To bound the broadcast size, ``max_ngrams`` is split evenly across
    languages and each keeps its most frequent n-grams. Empty input produces no languages.
    """
    sample_df = _sample_texts(labelled_df, sample_bytes, seed)
    train_df = sample_df.filter(~F.col("calibrates"))
    max_ngrams_per_lang = max(
        max_ngrams // max(train_df.select("lang").distinct().count(), 1), 1
    )

    def fit_language(counts):
        counts = counts.sort_by([("n", "descending"), ("gram", "ascending")]).slice(
            0, max_ngrams_per_lang
        )
        ngrams = np.frombuffer(b"".join(counts["gram"].to_pylist()), np.uint32).reshape(
            -1, order
        )
        tables = fit_kneser_ney(ngrams, counts["n"].to_numpy())
        arrays = {
            name: [getattr(table, name) for table in tables]
            for name in _NGRAM_TABLE_FIELDS
        }
        return pa.table(
            {
                "lang": [counts["lang"][0].as_py()] * order,
                "length": range(1, order + 1),
                **arrays,
            }
        )

    params = (
        _count_ngrams(train_df, order)
        .groupBy("lang")
        .applyInArrow(fit_language, _NGRAM_TABLE_SCHEMA)
        .toArrow()
    )
    params = params.sort_by([("lang", "ascending"), ("length", "ascending")])
    tables = [
        NgramTable(
            *(params[name][row].values.to_numpy() for name in _NGRAM_TABLE_FIELDS)
        )
        for row in range(len(params))
    ]
    models = [tables[start : start + order] for start in range(0, len(tables), order)]
    languages = tuple(params["lang"].to_pylist()[::order])
    broadcast_models = broadcast_with_code(labelled_df.sparkSession, models)
    uncalibrated = LanguageModels(
        languages,
        order,
        broadcast_models,
        1.0,
        (0.0,) * len(models),
        (np.inf,) * len(models),
    )
    return _calibrate(
        uncalibrated, sample_df.filter("calibrates"), false_rejection_rate
    )


def _sample_texts(labelled_df: DataFrame, sample_bytes: int, seed: int) -> DataFrame:
    """Sample texts by content hash. Each language's lowest-hash text is always included in the training split."""
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts_df = texts_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts_df = texts_df.withColumn(
        "draw",
        F.shiftrightunsigned(seeded_hash(F.col("text"), seed, "language sample"), 1),
    )
    lang_stats = texts_df.groupBy("lang").agg(
        (sample_bytes / F.sum(F.octet_length("text"))).alias("share"),
        F.min("draw").alias("lowest"),
        F.count("*").alias(N_ROWS),
    )
    is_min_hash = F.col("draw") == F.col("lowest")
    sample_df = lookup_join(texts_df, lang_stats, "lang").filter(
        is_min_hash | (F.col("draw") / 2.0**63 < F.col("share"))
    )
    is_holdout = ~is_min_hash & (F.col("draw") % CALIBRATION_MODULUS == 0)
    return checkpoint(
        sample_df.select("lang", "text", is_holdout.alias("calibrates")).distinct()
    )


def _count_ngrams(train_df: DataFrame, order: int) -> DataFrame:
    def count_partition(batches):
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in chunk_slices(texts):
                    ngrams = extract_char_ngrams(decode_texts(texts[chunk]), order)
                    packed = pa.array(
                        ngrams.rows.view(f"V{4 * order}").reshape(-1).tolist(),
                        pa.binary(),
                    )
                    counts = np.bincount(ngrams.places)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(packed)),
                            "gram": packed,
                            "n": counts,
                        }
                    )

    partial_counts = train_df.select("lang", "text").mapInArrow(
        count_partition, "lang string, gram binary, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _calibrate(
    models: LanguageModels, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    lang_index = (
        F.array_position(string_array(models.languages), F.col("lang")).cast("int") - 1
    )
    scored_df = checkpoint(
        holdout_df.select(
            lang_index.alias("place"), models.measure(F.col("text")).alias("fit")
        )
    )
    stats = F.col("fit")
    label_entropy = F.get("fit.entropies", F.col("place"))

    grid_df = scored_df.withColumn("sharpness", F.explode(double_array(SHARPNESS_GRID)))
    mse = F.round(
        F.avg(
            (1 - _softmax_probability(stats, label_entropy, F.col("sharpness"))) ** 2
        ),
        6,
    )
    errors = grid_df.groupBy("sharpness").agg(mse.alias("error")).collect()
    sharpness = min(
        ((row.error, row.sharpness) for row in errors), default=(0, models.sharpness)
    )[1]

    def aggregate_by_language(
        statistic: Column, defaults: tuple[float, ...]
    ) -> tuple[float, ...]:
        lang_stats = scored_df.groupBy("place").agg(
            statistic.alias("value"), F.count("*").alias("n")
        )
        value_by_index = dict(
            lang_stats.filter(F.col("n") >= MIN_CALIBRATION_TEXTS)
            .select("place", "value")
            .collect()
        )
        return tuple(
            value_by_index.get(index, default) for index, default in enumerate(defaults)
        )

    median_entropies = aggregate_by_language(
        F.median(label_entropy), models.usual_entropy
    )
    misfit = _misfit_score(
        stats, label_entropy, F.get(double_array(median_entropies), F.col("place"))
    )
    thresholds = aggregate_by_language(
        F.percentile(misfit, 1 - false_rejection_rate), models.max_misfit
    )
    return dataclasses.replace(
        models,
        sharpness=sharpness,
        usual_entropy=median_entropies,
        max_misfit=thresholds,
    )


def _softmax_probability(stats: Column, entropy: Column, sharpness: Column) -> Column:
    """Return the softmax probability of the language with the given cross-entropy."""

    def compute_softmax(min_entropy: Column) -> Column:
        def weight(value: Column) -> Column:
            return F.exp((min_entropy - value) * F.sqrt(stats["n_chars"]) * sharpness)

        return F.try_divide(
            weight(entropy),
            F.aggregate(stats["entropies"], F.lit(0.0), lambda acc, x: acc + weight(x)),
        )

    return let(F.array_min(stats["entropies"]), compute_softmax)


def _misfit_score(stats: Column, entropy: Column, median_entropy: Column) -> Column:
    return (entropy - median_entropy) * F.sqrt(
        F.least(stats["n_chars"], F.lit(MISFIT_CHAR_CAP))
    )
