"""Test the vectorised text utilities against plain Python equivalents."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm.texts import Words, iter_text_chunks, letter_code_points, map_texts
from tests.llm.samples import evaluate_column

text_batches = st.lists(
    st.text("ab \n\x00é語😀1.", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None)
@given(text_batches)
def test_words_are_split_and_hashed_by_bytes(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    expected = [re.findall("[^ \n]+", text) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert words.strings().to_pylist() == all_words
    assert words.counts.tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


@settings(deadline=None)
@given(text_batches)
def test_letters_are_kept_with_one_space_after_each_run(texts):
    code_points, offsets = letter_code_points(pa.array(texts))
    actual = [
        "".join(map(chr, code_points[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        "".join(f"{run} " for run in re.findall("[abé語]+", text)) for text in texts
    ]


def test_chunks_are_bounded_without_splitting_texts():
    texts = ["a" * 4, "b" * 4, "c" * 50, "", "d"]
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_chunks(pa.array(texts, pa.large_string()), 10)
    ]
    assert chunks == [texts[:2], texts[2:3], texts[3:]]


def test_map_texts_sanitises_nulls_and_invalid_utf8(spark):
    assert evaluate_column(
        spark, map_texts(lambda texts: texts, "text", "string"), [None]
    ) == [""]
    invalid_utf8_df = spark.range(1).selectExpr("cast(x'61ff' AS string) AS text")
    assert invalid_utf8_df.select(
        map_texts(lambda texts: texts, "text", "string")
    ).first() == ("a\ufffd",)
