"""Reading through disguised words. The insult and its disguises are made up for the test."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm.toxicity_features import tokenize_deobfuscated


def read(*texts):
    """Return the deobfuscated tokens and the obfuscation count for each text."""
    words, obfuscation_counts = tokenize_deobfuscated(pa.array(texts, pa.string()))
    tokens_by_text = [[] for _ in texts]
    for text_index, start, end in zip(words.owners, words.starts, words.ends):
        tokens_by_text[text_index].append(words.raw[start:end].decode())
    return list(zip(tokens_by_text, obfuscation_counts))


@pytest.mark.parametrize(
    ("text", "disguises"),
    [
        ("Gl0rp", 1),
        ("“glorp”", 0),
        ("¡Glorp…", 0),
        ("«\N{NO-BREAK SPACE}glorp\N{NO-BREAK SPACE}»", 0),
        ("\N{POUTING FACE}glorp", 0),
        ("gl\N{ZERO WIDTH SPACE}or\N{SOFT HYPHEN}p", 2),
        ("gl\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER RHO}", 2),
        ("\N{FULLWIDTH LATIN CAPITAL LETTER G}l0r\N{MATHEMATICAL BOLD CAPITAL P}", 3),
    ],
)
def test_normalizes_word_and_counts_obfuscations(text, disguises):
    assert read("“a”", text, "b") == [(["a"], 0), (["glorp"], disguises), (["b"], 0)]


def test_accented_and_non_latin_text_is_not_counted_as_obfuscation():
    (accented_tokens, accented_obfuscations), (
        cyrillic_tokens,
        cyrillic_obfuscations,
    ) = read("Größe été 文字", "просто слово")
    assert (accented_tokens, accented_obfuscations) == (["größe", "été", "文字"], 0)
    assert (len(cyrillic_tokens), cyrillic_obfuscations) == (2, 0)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("ao0$ “\N{ZERO WIDTH SPACE}\N{POUTING FACE}"), min_size=1
    )
)
def test_tokenization_is_independent_of_other_texts_in_batch(texts):
    assert read(*texts) == [read(text)[0] for text in texts]
