"""Small test corpora. All prose, insults, junk text and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "en": "th an er ing ed ou wh ly st ble",
    "de": "sch ein ung keit ach pf tz ver ü ß",
    "fr": "eau oi ment é è ç aux ier elle que",
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "size key part shard slot score label draw fold tokens seed position salt spans owner keep "
    "fingerprint text_id node host path rule verdict stack task rank input_row copies threshold "
    "source_hash"
).split()


def generate_words(rng: random.Random, word_count: int, lang: str = "en") -> list[str]:
    """Generate random words, varied enough that long n-grams do not repeat by chance."""
    syllables = SYLLABLES[lang].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_sentences(rng: random.Random, word_count: int, lang: str = "en") -> str:
    """Generate random prose with capitalization, full stops and paragraph breaks."""
    words = generate_words(rng, word_count, lang)
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, word_count, 9)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    doc_ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame from `texts`, numbered from 0 unless `doc_ids` is given."""
    rows = [
        (doc_ids[i] if doc_ids else i, text, "en", f"source{i % 3}", len(text or ""))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to test that operators handle name collisions with their own columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
