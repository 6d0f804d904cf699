"""Secret scanning: high-recall regexes extract candidates, and a random forest filters out false positives.

The forest is trained on manually labelled findings. Its features are the candidate's length, character
class transitions, dictionary coverage, document path and surrounding keywords. This module uses only
built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrywatch.llm.forest import RandomForest, fit_random_forest
from ferrywatch.llm.staging import keep, staging
from ferrywatch.operators.relational import skew_aware_join, broadcast_if_small

DICTIONARY_WORDS = 20_000
MAX_FINDINGS = 10_000
CONTEXT_CHARS = 40

# Matches a long token, or a shorter one on the right side of an assignment. Includes Base64 padding.
_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{8})"
    r"""(?:(?=[\w+/-]{16})|(?<=[=:] ?["']?)(?!//))"""
    r"[\w+/-]++(?:={1,2}(?![\w\"']))?"
)
# A credential prefix is a credential keyword, or an assignment followed by a quote or wide spacing.
_CREDENTIAL_KEYWORD_PATTERN = "(?i:auth(?:orization)?|bearer|credentials?|keys?|pass(?:code|phrase|wd|words?)?|pwd|secrets?|tokens?)"
_CREDENTIAL_PREFIX_PATTERN = (
    rf"""(?>(?:{_CREDENTIAL_KEYWORD_PATTERN}(?:\w{{0,{CONTEXT_CHARS}}}+["']?\s*+[=:]++>?|\s++(?i:is|was):?(?=\s)|\s)\s*+)++["']?"""
    r"""|[=:]>?\s*+["']|[=:](?:\h{2,}+|\t)(?=[\w+/-]{8}))"""
)
# Matches a prefixed value of any length or characters, up to its closing quote, else whitespace or trailing punctuation.
_CREDENTIAL_VALUE_PATTERN = (
    rf"(?=[=:abckpstABCKPST]){_CREDENTIAL_PREFIX_PATTERN}"
    r"""(?:(?<=")(?:[^"\\\n]|\\.)++(?=")|(?<=')(?:[^'\\\n]|\\.)++(?=')|[^\s"']*[^\s"'.,;:)\]}>])"""
)
_NGRAM_CHARS = 4

# Context keywords that indicate a credential, and those that indicate a likely false positive.
_SECRET_WORDS = "auth|bearer|credential|key|pass|private|pwd|secret|token"
_HARMLESS_WORDS = r"checksum|commit|digest|etag|hash|(?<![a-z])id\b|integrity|md5|revision|sha(?![a-z])|uuid|version"
# Path patterns for configuration files, and for examples or generated files.
_SETTINGS_PATHS = r"\.env|conf|credential|deploy|prod|secret|setting"
_EXAMPLE_PATHS = r"\bdocs?\b|example|fixture|lock|mock|readme|sample|test|vendor"


def _feature_columns() -> dict[str, Column]:
    value, length = F.col("value"), F.length("value")
    before, after, path = (
        F.lower(F.coalesce(name, F.lit(""))) for name in ("before", "after", "path")
    )
    words_before = F.substring_index(
        F.regexp_replace(F.substring_index(before, "\n", -1), r"\h+", " "), " ", -4
    )
    words_after = F.substring_index(F.substring_index(after, "\n", 1), " ", 3)

    def match_ratio(pattern: str) -> Column:
        return F.round(F.regexp_count(value, F.lit(pattern)) / length, 2)

    return {
        "length": length,
        "digit_transitions": match_ratio(r"\d(?=[A-Za-z])|[A-Za-z](?=\d)"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_ratio(r"[^\W_](?=[\W_])|[\W_](?=[^\W_])"),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "digit_pairs": match_ratio(r"\d(?=\d)"),
        "coverage": F.round("coverage", 2),
        "settings_path": path.rlike(_SETTINGS_PATHS),
        "example_path": path.rlike(_EXAMPLE_PATHS),
        "assigned": words_before.rlike(r"""[=:] ?["']?$"""),
        "secret_word_before": words_before.rlike(_SECRET_WORDS),
        "harmless_word_before": words_before.rlike(_HARMLESS_WORDS),
        "secret_word_after": words_after.rlike(_SECRET_WORDS),
    }


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: DataFrame


def build_corpus_dictionary(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS
) -> DataFrame:
    """Return the distinct character 4-grams of the most frequent lowercase words (at most 17 per word)."""
    words_df = docs.select(F.explode(F.split("text", " ")).alias("word"))
    counts_df = (
        words_df.filter(F.octet_length("word").between(_NGRAM_CHARS, 20))
        .groupBy("word")
        .count()
    )
    top_words_df = (
        counts_df.filter(F.col("word").rlike(r"\A[a-z]+\z"))
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
    )
    return keep(
        top_words_df.select(
            F.explode(_extract_char_ngrams(F.col("word"))).alias("fragment")
        ).distinct()
    )


def _extract_char_ngrams(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"(?=([a-z]{{{_NGRAM_CHARS}}}))"))


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Extract candidates as ``doc_id``, ``path``, ``start`` offset, ``value``, and ``before``/``after`` context.

    Add a ``label`` column to use these rows as training data for ``fit_secret_filter``. Tokens and prefixed
    values are matched separately, so a token inside a quoted value is also returned as its own candidate.
    """
    pattern_results = [
        F.struct(
            F.lit(pattern == _CREDENTIAL_VALUE_PATTERN).alias("announced"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("matches"),
            F.split("text", pattern).alias("gaps"),
        )
        for pattern in (_TOKEN_PATTERN, _CREDENTIAL_VALUE_PATTERN)
    ]
    matches_df = docs.select(
        "doc_id",
        F.col(path).cast("string").alias("path"),
        F.xxhash64("text").alias("version"),
        F.inline(F.array(*pattern_results)),
    )

    def build_candidate(match: Column, match_idx: Column) -> Column:
        gap = F.col("gaps")[match_idx]
        prefix = F.when(
            F.col("announced"),
            F.regexp_extract(match, f"^{_CREDENTIAL_PREFIX_PATTERN}", 0),
        ).otherwise("")
        return F.struct(
            match_idx.alias("number"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.substr(match, F.length(prefix) + 1).alias("value"),
            F.right(
                F.concat(gap, F.regexp_replace(prefix, r"\s+", " ")),
                F.lit(CONTEXT_CHARS),
            ).alias("before"),
            F.left(F.col("gaps")[match_idx + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    doc_keys = ["doc_id", "path", "version"]
    candidates_df = matches_df.select(
        *doc_keys, "announced", F.inline(F.transform("matches", build_candidate))
    ).distinct()
    match_window = Window.partitionBy(*doc_keys, "announced").orderBy("number")
    # A long identifier before a value is itself a candidate, but must still be part of that value's context.
    before = F.concat_ws("", F.lag("value").over(match_window), "before")
    with_offsets_df = candidates_df.select(
        *doc_keys,
        (F.sum("advance").over(match_window) - F.length("value")).alias("start"),
        "value",
        F.struct(
            "announced", F.right(before, F.lit(CONTEXT_CHARS)).alias("before"), "after"
        ).alias("context"),
    )
    deduplicated_df = with_offsets_df.groupBy(*doc_keys, "start", "value").agg(
        F.min("context").alias("context")
    )
    return deduplicated_df.select(
        "doc_id", "path", "start", "value", "context.before", "context.after"
    )


def with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the feature columns. Coverage is the fraction of a value's character 4-grams found in the dictionary."""
    keyed_df = candidates.withColumn("value_key", F.xxhash64("value"))
    ngrams_df = (
        keyed_df.select("value_key", "value")
        .distinct()
        .select("value_key", F.explode(_extract_char_ngrams(F.col("value"))))
    )
    matched_df = ngrams_df.toDF("value_key", "fragment").join(
        dictionary, "fragment", "semi"
    )
    counts_df = skew_aware_join(
        keyed_df,
        matched_df.groupBy("value_key").agg(F.count("*").alias("known")),
        ["value_key"],
    )
    ngram_count = F.greatest(F.length("value") - _NGRAM_CHARS + 1, F.lit(1))
    coverage_df = counts_df.withColumn(
        "coverage", F.coalesce("known", F.lit(0)) / ngram_count
    )
    features = [
        feature.cast("double").alias(name)
        for name, feature in _feature_columns().items()
    ]
    return coverage_df.select(*candidates.columns, *features)


def fit_secret_filter(
    findings: DataFrame,
    dictionary: DataFrame,
    max_findings: int = MAX_FINDINGS,
    num_trees: int = 16,
    max_depth: int = 6,
    seed: int = 0,
) -> SecretFilter:
    """Train on findings (``value``, ``before``, ``after``, ``path``), where ``label`` is 1 for a real secret.

    Findings without a label or value are dropped, and the rest are deduplicated and sampled by hash to at
    most ``max_findings`` rows. If none remain, the filter keeps every candidate. ``dictionary`` needs a
    ``fragment`` column (see ``build_corpus_dictionary``) and is broadcast only if its row count is small enough.
    """
    columns = [
        "value",
        "before",
        "after",
        "path",
        F.col("label").cast("boolean").cast("int"),
    ]
    valid_df = (
        findings.select(*columns).filter("label IS NOT NULL AND value != ''").distinct()
    )
    sample_df = (
        valid_df.withColumn("example", F.xxhash64(*valid_df.columns))
        .orderBy("example")
        .limit(max_findings)
    )
    dictionary = broadcast_if_small(dictionary.select("fragment"))
    with staging(findings.sparkSession, "secret-filter") as stage:
        training_df = stage(with_features(stage(sample_df), dictionary))
        return SecretFilter(
            fit_random_forest(
                training_df, list(_feature_columns()), num_trees, max_depth, seed
            ),
            dictionary,
        )


def scan_secrets(
    docs: DataFrame, model: SecretFilter, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Score candidates as ``doc_id``, ``start``, ``end``, ``value_sha256``, ``probability`` and ``is_secret``.

    Offsets are in code points, and raw values are not returned. The threshold is inclusive. Texts are
    scanned in full; null or empty texts produce no candidates, and a null path is treated as empty.
    Rows are deduplicated on id, path and text, and null ids are preserved. Other columns are
    ignored.
    """
    with staging(docs.sparkSession, "secret-scan") as stage:
        features_df = with_features(
            stage(find_candidates(docs, path)), model.dictionary
        )
        scored_df = keep(
            features_df.select(
                "doc_id",
                "start",
                (F.col("start") + F.length("value")).alias("end"),
                F.sha2("value", 256).alias("value_sha256"),
                F.round(model.forest.probability(), 6).alias("probability"),
            )
        )
    return scored_df.withColumn("is_secret", F.col("probability") >= threshold)
