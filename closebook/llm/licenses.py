"""Detect license notices in documents using only built-in Spark functions.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a license
family, `unknown` (an unrecognised license) or `none`. A family is only reported if its probability reaches
a calibrated threshold and the paragraph matches one of that family's templates; otherwise the notice is
labelled unknown. See `license_training` for model training.

The model's vocabulary is small enough to broadcast. A paragraph with no in-vocabulary n-grams has an empty
feature vector, whose class is `none`, so the feature lookup join also drops most text before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.frames import create_single_row_df
from closebook.llm.columns import (
    nested_literal,
    bind_once,
    extract_lowercase_words,
    coalesce_empty,
)
from closebook.llm.license_texts import NONE, UNKNOWN

# A line break ends a paragraph if it follows the end of a sentence or precedes a blank line.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))\s*"
NOTICE_FIELDS = (
    "paragraph",
    "family",
    "predicted",
    "probability",
    "template",
    "containment",
)


class LicenseTemplate(NamedTuple):
    family: str
    text: str
    features: list[int]


@dataclass(frozen=True)
class LicenseModel:
    """Trained license classifier. `weights[f][c]` is the coefficient of n-gram hash `ngrams[f]` for `classes[c]`."""

    classes: list[str]
    ngrams: list[int]
    weights: list[list[float]]
    bias: list[float]
    min_probability: float
    templates: list[LicenseTemplate]


def explode_ngrams(paragraphs_df: DataFrame) -> DataFrame:
    """Explode `text` into one row per unigram and bigram, with its hash (`ngram`) and `first` and `last` words."""
    words_df = paragraphs_df.withColumn("words", extract_lowercase_words("text"))
    ngrams_df = words_df.select("*", F.posexplode_outer("words").alias("at", "first"))
    ngrams_df = ngrams_df.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1))))
    ngrams_df = ngrams_df.withColumn(
        "last", F.get("words", F.col("at") + F.col("step"))
    ).filter("last IS NOT NULL")
    return ngrams_df.withColumn("ngram", F.xxhash64("step", "first", "last")).drop(
        "words", "at", "step"
    )


def find_notices(
    docs: DataFrame, model: LicenseModel, min_containment: float = 0.8
) -> DataFrame:
    """Return one row per paragraph classified as a license notice, with a zero-based paragraph index.

    `predicted` and `probability` are the model outputs. `template` is the predicted family's template with
    the highest `containment`, the fraction of its features found in the paragraph. `family` is the prediction
    if both probability and containment meet their thresholds, and `unknown` otherwise. Notices from
    duplicate rows are deduplicated.
    """
    texts = F.split(coalesce_empty("text"), PARAGRAPH_BREAK)
    ngrams = nested_literal(model.ngrams, "array<long>")
    paragraphs_df = docs.select(
        "doc_id", F.posexplode_outer(texts).alias("paragraph", "text")
    )
    vocabulary_df = create_single_row_df(docs.sparkSession).select(
        F.posexplode(ngrams).alias("feature", "ngram")
    )
    features_df = (
        explode_ngrams(paragraphs_df.withColumn("text_key", F.hash("text")))
        .join(F.broadcast(vocabulary_df), "ngram")
        .groupBy("doc_id", "paragraph", "text_key")
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )
    predictions_df = features_df.select(
        "*", F.inline(F.array(_predict_family(F.col("features"), model)))
    )
    closest_template = _find_closest_template(
        F.col("features"), F.col("predicted"), model
    )
    notices_df = predictions_df.filter(F.col("predicted") != NONE).select(
        "*", F.inline_outer(F.array(closest_template))
    )
    is_confirmed = (F.col("probability") >= model.min_probability) & (
        F.col("containment") >= min_containment
    )
    family = F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN)
    return notices_df.withColumn("family", family).select("doc_id", *NOTICE_FIELDS)


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Aggregate `find_notices` output into one (doc_id, license, families, notices) row per document.

    `families` is the sorted list of confirmed families, and `license` is the one that appears first in the
    text. `license` is `unknown` if all notices are unconfirmed, and `none` if there are no notices, as for
    null or empty text. Rows with the same id, including null, are treated as one document.
    """
    notices_df = find_notices(docs, model).select(
        "doc_id", F.struct(*NOTICE_FIELDS).alias("notice")
    )
    grouped = notices_df.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    families = F.array_remove("notices.family", UNKNOWN)
    return grouped.agg(F.sort_array(F.collect_list("notice")).alias("notices")).select(
        "doc_id",
        F.coalesce(F.get(families, 0), F.get("notices.family", 0), F.lit(NONE)).alias(
            "license"
        ),
        F.sort_array(F.array_distinct(families)).alias("families"),
        "notices",
    )


def _predict_family(features: Column, model: LicenseModel) -> Column:
    weights = nested_literal(model.weights, "array<array<double>>")
    classes = nested_literal(model.classes, "array<string>")

    def add_feature_weights(logits: Column, feature: Column) -> Column:
        return F.zip_with(
            logits, weights[feature], lambda logit, weight: logit + weight
        )

    def select_top_class(logits: Column) -> Column:
        def build_prediction(max_logit: Column) -> Column:
            exp_sum = F.aggregate(
                logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
            )
            predicted = classes[(F.array_position(logits, max_logit) - 1).cast("int")]
            return F.struct(
                predicted.alias("predicted"), (1 / exp_sum).alias("probability")
            )

        return bind_once(F.array_max(logits), build_prediction)

    return F.aggregate(
        features,
        nested_literal(model.bias, "array<double>"),
        add_feature_weights,
        select_top_class,
    )


def _find_closest_template(
    features: Column, family: Column, model: LicenseModel
) -> Column:
    """Return the family's template with the highest containment (the longest on ties), or null for `unknown`."""
    template_dicts = [template._asdict() for template in model.templates]
    templates = nested_literal(
        template_dicts,
        "array<struct<family: string, text: string, features: array<int>>>",
    )

    def score_template(template: Column) -> Column:
        size = F.size(template["features"])
        containment = F.size(F.array_intersect(template["features"], features)) / size
        return F.struct(
            containment.alias("containment"),
            size.alias("template_size"),
            template["text"].alias("template"),
        )

    return F.array_max(
        F.transform(
            F.filter(templates, lambda template: template["family"] == family),
            score_template,
        )
    )
