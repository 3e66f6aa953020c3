"""Bayesian language identification for web pages using text, HTML markup and URL signals.

    P(language | page)  ~  P(text | language) x P(declared | language) x P(language | host)

The last two factors are estimated from the input pages by aggregating their text-only language
probabilities (soft votes). If every template in a crawl declares English, that declaration is
therefore down-weighted. Priors are smoothed hierarchically: host toward domain, domain toward URL
suffix, and suffix toward the global prior. Each page is excluded from its own prior.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.llm.arrays import as_list_column, as_matrix
from flowsieve.llm.frames import materialize_and_release_shuffle
from flowsieve.llm.language_model import TrigramModel
from flowsieve.llm.urls import url_host
from flowsieve.llm.words import chunk_text_batches
from flowsieve.runtime import Saved, broadcast_if_small, spread

UNDETERMINED = "und"

# Country-code TLDs whose likely language code differs from the TLD itself.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "mx": "es",
    "uk": "en",
}

# Matches HTML comments, boilerplate elements, remaining tags and character references.
# Unclosed constructs match to the end of the input to keep matching linear on malformed HTML.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
    r"|<[a-z/!?][^>]*+>?|&#?\w{1,32};"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""

# Levels of the hierarchical prior, from coarsest to finest.
_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class LanguagePriorConfig:
    """Hyperparameters for the language priors.

    Each group gets `smoothing` pseudo-counts distributed according to its parent level.
    `suffix_trust` is the fraction assigned to the language implied by the URL suffix, and
    `markup_trust` is the fraction assumed to declare the correct language.
    """

    smoothing: float = 20.0
    suffix_trust: float = 0.7
    markup_trust: float = 0.9
    suffix_languages: Mapping[str, str] = field(
        default_factory=lambda: SUFFIX_LANGUAGES
    )

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ConfigurationError(
                "smoothing must be above 0, or a lone page has no prior"
            )
        if not (0 <= self.suffix_trust < 1 and 0 <= self.markup_trust < 1):
            raise ConfigurationError("suffix_trust and markup_trust must lie in [0, 1)")


def identify_languages(
    pages: DataFrame,
    model: TrigramModel,
    evidence: LanguagePriorConfig = LanguagePriorConfig(),
) -> DataFrame:
    """Predict the most probable model language for each row of `pages` (page_id, url, html).

    Returns `page_id`, `language`, its posterior `probability`, the `text_language` predicted from
    the full text alone, and the `declared_language` from the HTML.

    Missing signals are skipped: null or empty text has no `text_language`, a declared language
    unknown to the model is treated as undeclared, and a null or malformed URL uses the global
    prior. Ties are broken alphabetically. If the model has no languages, every page is labelled
    `und`. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    if not model.languages:
        model = TrigramModel(
            [UNDETERMINED], np.zeros((1, model.log_probabilities.shape[1]))
        )
    num_languages = len(model.languages)
    signals = materialize_and_release_shuffle(
        _extract_page_signals(pages, model, evidence)
    ).frame
    hosts = materialize_and_release_shuffle(
        signals.groupBy(*_LEVELS).agg(
            _elementwise_sum("votes", num_languages).alias("host_votes")
        )
    )
    declarations = (
        signals.groupBy("declared")
        .agg(_elementwise_sum("votes", num_languages))
        .collect()
    )

    votes_by_declaration = np.zeros((num_languages + 1, num_languages))
    for declared, votes in declarations:
        votes_by_declaration[declared] = votes
    predict_batch = partial(
        _compute_posteriors, model.languages, votes_by_declaration, evidence
    )
    signals_with_votes = signals.join(
        _add_domain_and_suffix_votes(hosts, num_languages), "host", "left"
    )
    return signals_with_votes.mapInArrow(
        lambda batches: map(predict_batch, batches),
        "page_id long, language string, probability double, "
        "text_language string, declared_language string",
    )


def _elementwise_sum(column: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(column)[i]) for i in range(length)))


def _extract_page_signals(
    pages: DataFrame, model: TrigramModel, evidence: LanguagePriorConfig
) -> DataFrame:
    """Extract each page's grouping keys, language hint indices (-1 if none) and text scores."""

    def language_index(language: Column) -> Column:
        position = F.array_position(F.lit(model.languages), language)
        return (F.coalesce(position, F.lit(0)) - 1).cast("int")

    def score_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            log_likelihoods = model.log_likelihoods(chunk["text"])
            votes = _softmax(log_likelihoods) * log_likelihoods.any(
                axis=1, keepdims=True
            )
            scored = chunk.drop_columns("text").append_column(
                "logs", as_list_column(log_likelihoods)
            )
            yield scored.append_column("votes", as_list_column(votes))

    host = F.nullif(F.regexp_replace(url_host(), r"^.*@|\.?(:\d*)?$", ""), F.lit(""))
    suffix = F.substring_index(host, ".", -1)
    group_keys = dict(zip(_LEVELS, (suffix, F.substring_index(host, ".", -2), host)))
    suffix_overrides = (
        F.when(suffix == tld, language)
        for tld, language in evidence.suffix_languages.items()
    )
    declared = F.nullif(
        F.lower(F.regexp_extract("html", _HTML_LANG_PATTERN, 1)), F.lit("")
    )
    parsed = spread(pages.select("page_id", "url", "html")).select(
        F.col("page_id").cast("long"),
        *(
            F.when(key.isNotNull(), F.xxhash64(key)).alias(level)
            for level, key in group_keys.items()
        ),
        language_index(F.coalesce(*suffix_overrides, suffix)).alias("suggested"),
        language_index(declared).alias("declared"),
        declared.alias("declared_language"),
        F.regexp_replace(F.make_valid_utf8("html"), _BOILERPLATE_PATTERN, " ").alias(
            "text"
        ),
    )
    passthrough_ddl = parsed.drop("text").schema.toNullable().toDDL()
    return parsed.mapInArrow(
        score_texts, f"{passthrough_ddl}, logs array<double>, votes array<double>"
    )


def _add_domain_and_suffix_votes(hosts: Saved, num_languages: int) -> DataFrame:
    """Join domain-level and suffix-level vote totals onto each host's votes."""
    joined = hosts.frame
    for level in _LEVELS[:-1]:
        level_votes = hosts.frame.groupBy(level).agg(
            _elementwise_sum("host_votes", num_languages).alias(f"{level}_votes")
        )
        materialized = materialize_and_release_shuffle(level_votes)
        joined = joined.join(
            broadcast_if_small(materialized.frame, materialized.rows * num_languages),
            level,
        )
    return broadcast_if_small(joined.drop(*_LEVELS[:-1]), hosts.rows * num_languages)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _host_priors(
    batch: pa.RecordBatch, global_votes: np.ndarray, evidence: LanguagePriorConfig
) -> np.ndarray:
    num_languages = len(global_votes)
    page_votes = as_matrix(batch["votes"], num_languages)
    prior = (global_votes - page_votes).clip(0) + 1
    prior /= prior.sum(axis=1, keepdims=True)
    suffix_one_hot = np.eye(num_languages + 1, num_languages)[
        batch["suggested"].to_numpy()
    ]
    prior += evidence.suffix_trust * (
        suffix_one_hot - prior * suffix_one_hot.sum(axis=1, keepdims=True)
    )
    for level in _LEVELS:
        leave_one_out_votes = (
            as_matrix(
                batch[f"{level}_votes"].fill_null([0.0] * num_languages), num_languages
            )
            - page_votes
        )
        prior = leave_one_out_votes.clip(0) + evidence.smoothing * prior
        prior /= prior.sum(axis=1, keepdims=True)
    return prior


def _declaration_likelihoods(
    votes_by_declaration: np.ndarray, evidence: LanguagePriorConfig
) -> np.ndarray:
    """Return P(declared | language), with a final row of ones for pages with no declaration."""
    num_languages = votes_by_declaration.shape[1]
    prior = (
        evidence.markup_trust * np.eye(num_languages)
        + (1 - evidence.markup_trust) / num_languages
    )
    smoothed_counts = votes_by_declaration[:num_languages] + evidence.smoothing * prior
    return np.vstack(
        [smoothed_counts / smoothed_counts.sum(axis=0), np.ones(num_languages)]
    )


def _compute_posteriors(
    languages: list[str],
    votes_by_declaration: np.ndarray,
    evidence: LanguagePriorConfig,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    text_scores = as_matrix(batch["logs"], len(languages))
    markup_likelihoods = _declaration_likelihoods(votes_by_declaration, evidence)[
        batch["declared"].to_numpy()
    ]
    prior = _host_priors(batch, votes_by_declaration.sum(axis=0), evidence)
    posterior = _softmax(text_scores + np.log(markup_likelihoods) + np.log(prior))
    labels = pa.array(languages)
    return pa.record_batch(
        {
            "page_id": batch["page_id"],
            "language": labels.take(posterior.argmax(axis=1)),
            "probability": posterior.max(axis=1),
            "text_language": labels.take(
                pa.array(text_scores.argmax(axis=1), mask=~text_scores.any(axis=1))
            ),
            "declared_language": batch["declared_language"],
        }
    )
