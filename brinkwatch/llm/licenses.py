"""Detect licence notices with a paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts its licence family, or "unknown".
The probabilities and the bias towards "unknown" are calibrated on held-out examples. A prediction is confirmed only if
the paragraph also contains most bigrams of one of that family's templates: its common notices and the sentences of its
full texts. Because licences quote and reference each other, a document is assigned the family with the most confirmed
text rather than that of its highest-confidence paragraph.

Every paragraph of every text is scanned, but only the IDs of in-vocabulary n-grams are passed downstream.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs
from brinkwatch.llm.license_notices import (
    BOILERPLATE,
    UNKNOWN,
    build_grant_examples,
    load_clauses,
    build_notice_examples,
)
from brinkwatch.llm.tables import create_literal_table, row_key, to_valid_utf8
from brinkwatch.runtime import written

# N-grams made up entirely of these words carry no licence signal.
STOP_WORDS = """
    and any are as at be been by can for from has in into is it may not of on or that this to under was were with you
    0 1 2 3 4 c los no
""".split()

# Split after a line that ends a sentence, or before a line with no words. Line-wrapped sentences stay intact.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|(?=[^\p{L}\p{N}\n]*+\n))"
_SKIPPED_WORDS = ("the", "a", "an", "v", "version")

# Matches a negated licence grant up to the end of its clause or sentence.
_NEGATION_PATTERN = (
    r"(?:\bnot|n't|\bnever|\bno longer)\s+(?:be(?:en)?\s+)?"
    r"(?:licensed|released|distributed|published|available)\s+under\b.*?(?=\bbut\b|[,;]|\.(?!\d)|\z)"
)

# Matches a licence and the operator that follows it in an SPDX expression.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERAND = (
    rf"((?:{_SPDX_TAG}|\G(?!\A))[ (]*[\w.+-]+(?: WITH [\w.-]+)?\)*) (?i:OR|AND)(?= )"
)

MIN_SIMILARITY = 0.8

_VOCABULARY_SCHEMA = {"feature": "int", "gram": "string"}
_N_VARIANTS = 8
_MIN_CLAUSE_BIGRAMS = 10
_EXAMPLES_PER_TASK = 20_000
_MAX_ITERATIONS = 2000
_TEMPERATURES = (0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def _replace_if_contains(
    text: Column, substring: str, pattern: str, replacement: str
) -> Column:
    """Apply ``regexp_replace`` only to text containing ``substring``, a prefilter for rare patterns that require it."""
    return F.when(
        text.contains(substring), F.regexp_replace(text, pattern, replacement)
    ).otherwise(text)


def _tokenize(lower_text: Column) -> Column:
    """Split lowercase text into words and numbers, normalized so that "GPLv3", "GPL version 3" and "GPL-3" match."""
    normalized = F.replace(
        F.replace(lower_text, F.lit("licenc"), F.lit("licens")),
        F.lit("gplv"),
        F.lit("gpl "),
    )
    without_negations = _replace_if_contains(
        normalized, "under", f"(?s){_NEGATION_PATTERN}", ""
    )
    words = F.regexp_extract_all(without_negations, F.lit(r"\p{L}+|\p{N}+"), 0)
    for skipped_word in _SKIPPED_WORDS:
        words = F.array_remove(words, skipped_word)
    return words


def _explode_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Explode ``paragraph`` into one row per unigram and bigram, keeping the other columns."""
    other_cols = [name for name in paragraphs.columns if name != "paragraph"]
    return (
        paragraphs.select(*other_cols, _tokenize(F.lower("paragraph")).alias("words"))
        .selectExpr("*", "posexplode_outer(words) AS (position, word)")
        .selectExpr(
            *other_cols,
            "explode_outer(array(word, concat(word, ' ', get(words, position + 1)))) AS gram",
        )
    )


def _typed_literal(values: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class LicenseModel:
    """Per-family templates and classifier weights. Only the leading n-grams of ``vocabulary`` have weights.

    "Unknown" is the first family. Templates are lists of bigram IDs, some of which may be too rare to have weights.
    """

    families: list[str]
    vocabulary: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: list[list[list[int]]]

    @property
    def n_words(self) -> int:
        """Number of unigrams in the vocabulary. They precede the bigrams."""
        return sum(" " not in ngram for ngram in self.vocabulary)

    def featurize(self, paragraphs: DataFrame) -> DataFrame:
        """Replace ``paragraph`` with ``features``, the IDs of its in-vocabulary n-grams. Drop rows that have none."""
        vocabulary = create_literal_table(
            paragraphs.sparkSession, enumerate(self.vocabulary), _VOCABULARY_SCHEMA
        )
        grouped = (
            _explode_ngrams(paragraphs)
            .join(F.broadcast(vocabulary), "gram")
            .groupBy(*paragraphs.drop("paragraph").columns)
        )
        return grouped.agg(F.expr("sort_array(collect_set(feature)) AS features"))

    def logits(self) -> Column:
        """Compute each family's logit from a row's ``features``."""
        weights = _typed_literal(self.weights.round(4).tolist(), "array<array<double>>")
        return F.aggregate(
            F.filter("features", lambda feature: feature < len(self.weights)),
            _typed_literal(self.intercepts.tolist(), "array<double>"),
            lambda logits, feature: F.zip_with(
                logits, weights[feature], lambda logit, weight: logit + weight
            ),
        )

    def comparisons(self, family_index: Column) -> Column:
        """For each of the family's templates, return its ``size`` and its bigrams found in ``features`` (``held``)."""
        templates = _typed_literal(self.templates, "array<array<array<int>>>")[
            family_index
        ]

        def match_template(bigrams: Column) -> Column:
            return F.struct(
                F.array_intersect("features", bigrams).alias("held"),
                F.size(bigrams).alias("size"),
            )

        return F.transform(templates, match_template)


def _augment_examples(
    spark: SparkSession, examples: Sequence[tuple[str, str]], n_variants: int
) -> DataFrame:
    """Generate ``n_variants`` paragraphs per example by appending boilerplate and, in most variants, dropping words."""
    variant = F.col("variant")
    sampled_words = F.filter(
        F.split("wording", " "),
        lambda _, i: (variant % 8 < 3)
        | (F.pmod(F.xxhash64("wording", variant, i), 10) > 0),
    )
    boilerplate = F.when(
        variant > 0,
        F.lit(list(BOILERPLATE))[F.pmod(F.hash("wording", variant), len(BOILERPLATE))],
    )
    return (
        create_literal_table(spark, examples, {"family": "string", "wording": "string"})
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(n_variants - 1))))
        .select(
            "family",
            "wording",
            F.concat_ws(" ", sampled_words, boilerplate).alias("paragraph"),
        )
    )


def split_examples(spark: SparkSession, labelled: DataFrame | None = None) -> DataFrame:
    """Split the built-in and user-supplied examples into training and held-out sets.

    Each row has an ``example`` ID, ``family``, ``paragraph`` and ``held_out`` flag. One sixth of the source texts are
    held out with all their variants, and held-out paragraphs with the same tokens as a training paragraph are dropped.
    Fixed notice sentences are too few to hold out, and are oversampled to balance the grant examples.
    """
    augmented = _augment_examples(spark, build_grant_examples(), _N_VARIANTS).union(
        _augment_examples(spark, load_clauses(), 1)
    )
    if labelled is not None:
        augmented = augmented.union(labelled.select("family", "paragraph", "paragraph"))
    notices = _augment_examples(
        spark, build_notice_examples(), 5 * _N_VARIANTS
    ).withColumn("held_out", F.lit(False))
    examples = augmented.withColumn(
        "held_out", F.pmod(F.hash(_tokenize(F.lower("wording"))), 6) == 0
    ).union(notices)
    derived_cols = {
        "example": F.monotonically_increasing_id(),
        "words": _tokenize(F.lower("paragraph")),
    }
    examples = written(examples.withColumns(derived_cols))
    training = examples.where("NOT held_out")
    return training.unionByName(
        examples.where("held_out").join(training, "words", "anti")
    )


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Apply the temperature and "unknown" logit shift that minimize held-out log loss, found by grid search."""
    adjusted_logits = "transform(logits, (logit, family) -> logit / temperature + IF(family = 0, shift, 0))"
    best = (
        model.featurize(held_out)
        .select("label", model.logits().alias("logits"))
        .withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
        .withColumn("shift", F.explode(F.lit(list(_UNKNOWN_SHIFTS))))
        .withColumn("logits", F.expr(adjusted_logits))
        .groupBy("temperature", "shift")
        .agg(
            F.avg(
                F.log(_array_sum(F.transform("logits", F.exp)))
                - F.expr("logits[label]")
            ).alias("loss")
        )
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    if best is None:
        return model
    intercepts = model.intercepts / best.temperature
    intercepts[0] += best["shift"]
    return replace(
        model, weights=model.weights / best.temperature, intercepts=intercepts
    )


def _get_top_ngrams(examples: DataFrame, limit: int) -> list[str]:
    """Return the most frequent n-grams, unigrams first, excluding those made up entirely of stop words."""
    has_content_word = F.exists(
        F.split("gram", " "), lambda word: ~word.isin(STOP_WORDS)
    )
    counts = (
        _explode_ngrams(examples.select("paragraph"))
        .where(has_content_word)
        .groupBy("gram")
        .count()
    )
    ngrams = [
        row.gram for row in counts.orderBy(F.desc("count"), F.hash("gram")).take(limit)
    ]
    return sorted(ngrams, key=lambda ngram: " " in ngram)


def _with_templates(spark: SparkSession, model: LicenseModel) -> LicenseModel:
    """Add templates for the notices and for licence clauses that have no near-duplicate in another family."""
    examples = [
        (*notice, False) for notice in build_grant_examples() + build_notice_examples()
    ] + [(*clause, True) for clause in load_clauses()]
    examples_df = create_literal_table(
        spark,
        examples,
        {"family": "string", "wording": "string", "is_clause": "boolean"},
    )
    examples_df = examples_df.withColumn("paragraph", F.col("wording"))
    weighted_ngrams = set(model.vocabulary)
    all_ngrams = _get_top_ngrams(examples_df, sum(len(text) for _, text, _ in examples))
    rare_bigrams = [
        ngram for ngram in all_ngrams if " " in ngram and ngram not in weighted_ngrams
    ]
    model = replace(model, vocabulary=model.vocabulary + rare_bigrams)
    rows = sorted(model.featurize(examples_df).collect())
    n_unigrams = model.n_words
    clauses_by_feature = defaultdict(list)
    for row_index, row in enumerate(rows):
        for feature in row.features if row.is_clause else ():
            clauses_by_feature[feature].append(row_index)

    templates = {family: set() for family in model.families}
    for row in rows:
        bigrams = tuple(feature for feature in row.features if feature >= n_unigrams)
        overlaps = Counter(
            i
            for bigram in bigrams
            for i in clauses_by_feature[bigram]
            if rows[i].family != row.family
        )
        is_distinctive = len(bigrams) >= _MIN_CLAUSE_BIGRAMS and max(
            overlaps.values(), default=0
        ) < MIN_SIMILARITY * len(bigrams)
        if bigrams and row.family != UNKNOWN and (is_distinctive or not row.is_clause):
            templates[row.family].add(bigrams)
    return replace(
        model,
        templates=[
            sorted(map(list, family_templates))
            for family_templates in templates.values()
        ],
    )


def fit_license_model(
    spark: SparkSession,
    labelled: DataFrame | None = None,
    max_labelled: int = 100_000,
    max_features: int = 3000,
    reg_param: float = 1e-4,
) -> LicenseModel:
    """Fit on the built-in examples and up to ``max_labelled`` user-supplied rows of ``family`` and ``paragraph``.

    Rows held out by ``split_examples`` are used for calibration. ``max_features`` limits the number of weighted
    n-grams, which are broadcast together with the bigrams of the built-in templates.
    """
    if labelled is not None:
        labelled = (
            labelled.select("family", "paragraph")
            .dropna()
            .orderBy(F.xxhash64("paragraph"))
            .limit(max_labelled)
        )
    examples = split_examples(spark, labelled)
    counts = dict(examples.groupBy("family").count().collect())
    families = [UNKNOWN, *sorted(counts.keys() - {UNKNOWN})]
    label = (
        (F.array_position(F.lit(families), F.col("family")) - 1)
        .cast("int")
        .alias("label")
    )
    examples = examples.select("example", label, "held_out", "paragraph")

    vocabulary = _get_top_ngrams(examples.where("NOT held_out"), max_features)
    training = _explode_ngrams(examples.where("NOT held_out")).groupBy(
        "example", "label"
    )
    n_partitions = 1 + sum(counts.values()) // _EXAMPLES_PER_TASK
    training = written(
        training.agg(F.collect_set("gram").alias("grams")).repartition(n_partitions)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="grams", outputCol="features"
    )
    lr = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=2e-3,
    )
    lr_model = lr.fit(vectorizer.transform(training))
    if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The licence classifier did not converge in {_MAX_ITERATIONS} iterations"
        )

    weights = lr_model.coefficientMatrix.toArray().T
    intercepts = lr_model.interceptVector.toArray()
    model = LicenseModel(families, vocabulary, weights, intercepts, templates=[])
    return _with_templates(spark, _calibrate(model, examples.where("held_out")))


def _detect_notices(
    docs: DataFrame, model: LicenseModel, min_probability: float, min_similarity: float
) -> DataFrame:
    text = _replace_if_contains(
        to_valid_utf8(), _SPDX_TAG, _SPDX_OPERAND, f"$1\n\n{_SPDX_TAG}"
    )
    paragraphs = docs.select(
        row_key().alias("key"), F.split(text, _PARAGRAPH_END).alias("paragraphs")
    )
    coverage = "size(template.held) / template.size"
    return (
        model.featurize(
            paragraphs.selectExpr(
                "key", "posexplode_outer(paragraphs) AS (number, paragraph)"
            )
        )
        .where(f"array_max(features) >= {model.n_words}")
        .withColumn("logits", model.logits())
        .withColumn(
            "odds",
            F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
        )
        .withColumn("total", _array_sum(F.col("odds")))
        .selectExpr(
            "key",
            "number",
            "features",
            "total",
            "posexplode_outer(odds) AS (label, own)",
        )
        .where(f"label > 0 AND own / total >= {min_probability}")
        .select(
            "key",
            "number",
            F.lit(model.families)[F.col("label")].alias("family"),
            F.expr("own / total AS probability"),
            model.comparisons(F.col("label")).alias("compared"),
        )
        .selectExpr(
            "* EXCEPT (compared)",
            f"coalesce(array_max(transform(compared, template -> {coverage})), 0) AS similarity",
            f"size(array_distinct(flatten(filter(compared, template -> {coverage} >= {min_similarity}).held))) AS n_pairs",
        )
        .withColumn("confirmed", F.col("n_pairs") > 0)
    )


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.3,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per document, ``paragraph`` index and candidate ``family``, ``confirmed`` if a template matches.

    Only paragraphs with an in-vocabulary bigram are classified. Each licence in an SPDX expression is treated as a
    separate paragraph, and negated grants ("not licensed under") are ignored.
    """
    notices = _detect_notices(docs, model, min_probability, min_similarity)
    return notices.selectExpr(
        "key.doc_id",
        "number AS paragraph",
        "family",
        "probability",
        "similarity",
        "confirmed",
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.3,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's top ``license`` by ``evidence``, its highest ``probability``, and all confirmed ``families``.

    Evidence is the number of matched bigrams in confirmed templates, weighted by paragraph probability and summed over
    the document. ``n_notices`` and ``n_unconfirmed`` count confirmed and unconfirmed predictions. If none is confirmed,
    as with null and empty texts, the licence is "unknown" and the probability is null. Ties go to the name that sorts
    last. Duplicate rows each get a result, other columns are ignored, and empty input produces empty output.
    """
    family_aggs = exprs(
        "round(sum(n_pairs * probability), 9) AS evidence",
        "max(probability) FILTER (WHERE confirmed) AS probability",
        "count_if(confirmed) AS n_notices",
        "count_if(NOT confirmed) AS n_unconfirmed",
    )
    document_aggs = exprs(
        "max(struct(evidence, family, probability)) FILTER (WHERE n_notices > 0) AS best",
        "collect_set(family) FILTER (WHERE n_notices > 0) AS families",
        "sum(n_notices) AS n_notices",
        "sum(n_unconfirmed) AS n_unconfirmed",
    )
    notices = _detect_notices(docs, model, min_probability, min_similarity)
    return (
        docs.select(row_key().alias("key"))
        .join(
            notices.groupBy("key", "family")
            .agg(*family_aggs)
            .groupBy("key")
            .agg(*document_aggs),
            "key",
            "left",
        )
        .selectExpr(
            "key.doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS license",
            "best.probability",
            "coalesce(best.evidence, 0) AS evidence",
            "coalesce(sort_array(families), array()) AS families",
            "coalesce(n_notices, 0) AS n_notices",
            "coalesce(n_unconfirmed, 0) AS n_unconfirmed",
        )
    )
