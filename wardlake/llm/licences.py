"""Licence notice detection with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression on sparse word n-grams assigns each paragraph a licence family or the
class ``unknown``. Its probabilities are calibrated on held-out examples, and a prediction counts as
confirmed if the paragraph also overlaps one of that family's templates.
"""

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.frames import (
    evaluate_once,
    with_row_key,
    restore_columns,
    materialize_to_scratch,
)
from wardlake.llm.licence_texts import TEMPLATES, UNKNOWN_EXAMPLES, build_notices
from wardlake.llm.words import SEPARATORS, tokenize_lowercase
from wardlake.sources.constants import constant_table

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *TEMPLATES)

# English stop words. N-grams made up only of stop words and numbers are excluded from the features.
_STOP_WORDS = (
    "a all an and any are as at be before by can for from has have he her in into is it its may no not of on or "
    "shall she should that the this to was were when which with you"
).split()

# Non-ASCII punctuation that is often adjacent to words in a notice.
_TYPOGRAPHIC_MARKS = "\u00a0©®™«»‘’“”„–—…•"

_VARIANTS, _HELD_OUT_VARIANTS = 16, 4
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8)
_NOTICES_SCHEMA = "array<struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>>"


class LicenceModel(NamedTuple):
    """A calibrated licence classifier. Its tables scale with the template vocabulary, not with the corpus.

    ``weights`` has one weight per class for each ``gram``, and ``templates`` has the bigrams (``pairs``)
    of each notice in a ``family``. Every n-gram contains at least one of the ``keywords``. Predictions
    with a probability below ``threshold`` fall back to the unknown class.
    """

    weights: DataFrame
    intercepts: list[float]
    keywords: list[str]
    threshold: float
    templates: DataFrame


def _tokenize(text_col: str) -> Column:
    normalized = F.replace(
        F.replace(text_col, F.lit("icence"), F.lit("icense")),
        F.lit("ICENCE"),
        F.lit("ICENSE"),
    )
    return tokenize_lowercase(normalized, SEPARATORS + _TYPOGRAPHIC_MARKS)


def _extract_ngrams(words: Column, lengths: tuple[int, ...] = (1, 2, 3)) -> Column:
    """Return the distinct n-grams of an array of words."""

    def build_ngrams(tokens: Column, length: int) -> Column:
        starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - length + 1, F.lit(0)))
        return F.transform(
            starts,
            lambda _, i: F.concat_ws(
                " ", *[F.get(tokens, i + offset) for offset in range(length)]
            ),
        )

    return evaluate_once(
        words,
        lambda tokens: F.array_distinct(
            F.concat(*[build_ngrams(tokens, n) for n in lengths])
        ),
    )


def _is_keyword(word: Column) -> Column:
    return ~word.isin(_STOP_WORDS) & ~word.rlike(r"^\p{N}+$")


def _log_softmax(
    logits: Column, target_logit: Column, temperature: float = 1.0
) -> Column:
    """Return the temperature-scaled log-softmax of ``target_logit`` over ``logits``."""
    return -F.log(
        reduce(
            add,
            [
                F.exp((logits[i] - target_logit) / temperature)
                for i in range(len(CLASSES))
            ],
        )
    )


def _generate_examples(texts: DataFrame) -> DataFrame:
    """Augment each text with word dropout, and sample a few of its words in shuffled order as unknown examples."""
    variants = texts.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1)))
    )

    def hash_position(position: Column) -> Column:
        return F.xxhash64("text", "variant", position)

    # The mask token is out of vocabulary, so no n-gram feature can span it.
    mask_token = F.lit("-")
    is_original = F.col("variant") == 0
    masked_words = F.transform(
        "words",
        lambda word, i: F.when(
            is_original | (hash_position(i) % 12 != 0), word
        ).otherwise(mask_token),
    )
    shuffled = F.sort_array(
        F.transform(
            "words", lambda word, i: F.struct(hash_position(i), word.alias("word"))
        )
    )
    sampled_words = F.flatten(
        F.transform(
            F.slice(shuffled, 1, 3), lambda entry: F.array(entry.word, mask_token)
        )
    )
    held_out = (F.col("variant") >= _VARIANTS - _HELD_OUT_VARIANTS).alias("held_out")
    examples = variants.select("family", held_out, masked_words.alias("words")).union(
        variants.select(F.lit(UNKNOWN), held_out, sampled_words)
    )
    label = F.array_position(F.lit(list(CLASSES)), F.col("family")) - 1
    return examples.select(
        label.cast("int").alias("label"),
        "held_out",
        _extract_ngrams(F.col("words")).alias("grams"),
    )


def _calibrate(scored: DataFrame, false_positive_rate: float) -> tuple[float, float]:
    """Return the temperature that minimizes log loss and a probability threshold that meets ``false_positive_rate``."""
    logits = F.col("logits")
    log_likelihoods = scored.agg(
        *[F.avg(_log_softmax(logits, logits[F.col("label")], t)) for t in _TEMPERATURES]
    ).first()
    temperature = max(zip(log_likelihoods, _TEMPERATURES))[1]
    max_family_prob = F.exp(
        _log_softmax(
            logits, F.array_max(F.slice(logits, 2, len(TEMPLATES))), temperature
        )
    )
    threshold = (
        scored.filter("label = 0")
        .agg(F.percentile(max_family_prob, 1 - false_positive_rate))
        .first()[0]
    )
    return temperature, max(threshold, 0.5)


def train_licence_model(
    spark: SparkSession, *, false_positive_rate: float = 0.002
) -> LicenceModel:
    """Fit the classifier on variants of the built-in notices, and calibrate it on held-out variants.

    ``false_positive_rate`` is the maximum fraction of held-out unknown examples that are assigned a family.
    """
    rows = [
        *build_notices(),
        *({"family": UNKNOWN, "text": text} for text in UNKNOWN_EXAMPLES),
    ]
    texts = materialize_to_scratch(
        constant_table(spark, rows, "family string, text string").withColumn(
            "words", _tokenize("text")
        )
    )
    ngrams = texts.select(F.explode(_extract_ngrams(F.col("words"))).alias("gram"))
    ngrams = ngrams.filter(F.exists(F.split("gram", " "), _is_keyword))
    vocabulary = ngrams.agg(F.sort_array(F.collect_set("gram"))).first()[0]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    examples = vectorizer.transform(
        materialize_to_scratch(_generate_examples(texts).coalesce(1))
    )

    classifier = LogisticRegression(
        regParam=1e-4, standardization=False, maxIter=40
    ).fit(examples.filter("NOT held_out"))
    logits = vector_to_array("rawPrediction").alias("logits")
    scored = classifier.transform(examples.filter("held_out")).select("label", logits)
    temperature, threshold = _calibrate(
        materialize_to_scratch(scored), false_positive_rate
    )

    coefficients = (
        (classifier.coefficientMatrix.toArray().T / temperature).round(4).tolist()
    )
    weights = [
        {"gram": ngram, "weights": row} for ngram, row in zip(vocabulary, coefficients)
    ]
    return LicenceModel(
        weights=materialize_to_scratch(
            constant_table(spark, weights, "gram string, weights array<double>")
        ),
        intercepts=(classifier.interceptVector.toArray() / temperature).tolist(),
        keywords=[ngram for ngram in vocabulary if " " not in ngram],
        threshold=threshold,
        templates=texts.groupBy("family").agg(
            F.collect_list(_extract_ngrams(F.col("words"), (2,))).alias("pairs")
        ),
    )


def _classify_paragraphs(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return the paragraphs assigned a ``family``, with its ``probability`` and their in-vocabulary ``grams``."""
    # Paragraphs with no keyword have no features and are unknown. Filter first so most are never exploded or shuffled.
    candidates = paragraphs.filter(
        F.exists(_tokenize("text"), lambda word: word.isin(model.keywords))
    ).distinct()
    with_size = candidates.withColumn("size", F.size(_tokenize("text")))
    ngrams = with_size.select(
        "key",
        "paragraph",
        "size",
        F.explode_outer(_extract_ngrams(_tokenize("text"))).alias("gram"),
    )
    logits = [
        F.sum(F.col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    per_paragraph = ngrams.join(F.broadcast(model.weights), "gram").groupBy(
        "key", "paragraph", "size"
    )
    scored = per_paragraph.agg(
        F.array(*logits).alias("logits"), F.collect_list("gram").alias("grams")
    )
    max_logit = F.array_max("logits")
    family = F.element_at(
        F.lit(list(CLASSES)), F.array_position("logits", max_logit).cast("int")
    )
    predictions = scored.withColumns(
        {
            "family": family,
            "probability": F.exp(_log_softmax(F.col("logits"), max_logit)),
        }
    )
    return predictions.filter(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= model.threshold)
    )


def _compute_template_similarity(pairs: Column) -> Column:
    """Return the keyword bigram overlap as a fraction of the template, or of the paragraph if it is shorter."""
    keyword_bigrams = F.filter(
        pairs, lambda bigram: F.exists(F.split(bigram, " "), _is_keyword)
    )
    max_overlap = F.least(
        F.size(keyword_bigrams), F.greatest(F.col("size") - 1, F.lit(5))
    )
    return F.size(F.array_intersect(keyword_bigrams, "grams")) / max_overlap


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    paragraph_break: str = r"\n+",
    min_similarity: float = 0.7
) -> DataFrame:
    """Add each document's ``notices``, and ``licences``, the sorted families of its confirmed notices.

    Each notice has the paragraph index, the family, the calibrated probability, the similarity to the
    family's nearest template, and whether that meets ``min_similarity``. ``paragraph_break`` is a
    regular expression.

    Null and empty texts have no notices, and long texts are not truncated. Ties between classes resolve
    in ``CLASSES`` order, with unknown first. Duplicate rows get the same result, and null ids are
    treated like any other id.
    """
    exploded_paragraphs = F.posexplode_outer(F.split("text", paragraph_break)).alias(
        "paragraph", "text"
    )
    predictions = _classify_paragraphs(
        with_row_key(docs).select("key", exploded_paragraphs), model
    )
    with_templates = predictions.join(F.broadcast(model.templates), "family")
    with_similarity = with_templates.withColumn(
        "similarity", F.array_max(F.transform("pairs", _compute_template_similarity))
    )
    notice = F.struct(
        "paragraph",
        "family",
        "probability",
        "similarity",
        F.col("similarity") >= min_similarity,
    )
    notices_by_key = materialize_to_scratch(
        with_similarity.groupBy("key").agg(
            F.sort_array(F.collect_list(notice)).cast(_NOTICES_SCHEMA).alias("notices")
        )
    )
    notices = F.coalesce("notices", F.array().cast(_NOTICES_SCHEMA))
    confirmed_families = F.sort_array(
        F.array_distinct(F.filter(notices, lambda notice: notice.confirmed).family)
    )
    return restore_columns(
        with_row_key(docs).join(notices_by_key, "key", "left"),
        docs,
        notices=notices,
        licences=confirmed_families,
    )
