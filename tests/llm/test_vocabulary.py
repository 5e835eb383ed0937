import os
import pickle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetlake.llm.vocabulary import RankFile, Vocabulary

VOCABULARY_FILES = {
    "byte_bpe_50k.tiktoken": (50_256, 50_257),
    "byte_bpe_multi_50k.tiktoken": (50_256, 50_257),
    "byte_bpe_50k.json": (50_256, 50_257),
    "piece_bpe_32k.model": (2, 32_000),
    "word_bpe_49k.json": (49_407, 49_408),
}


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_loads_each_supported_file_format(name):
    vocabulary = pickle.loads(
        pickle.dumps(Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    )
    assert (vocabulary.end_of_text, vocabulary.size) == VOCABULARY_FILES[name]
    assert len(vocabulary.encode("")) == len(vocabulary.spans("")[0]) == 0

    text = "Café 🜁  </s> <|endoftext|>\nhello world"
    ids, (starts, ends) = vocabulary.encode(text), vocabulary.spans(text)
    assert (
        vocabulary.end_of_text not in ids
        and len(ids) == len(starts)
        and (starts < ends).all()
    )
    assert text[starts[-1] : ends[-1]].strip() == "world"
    assert vocabulary.decode(ids) == text or name.startswith("word")


def test_rejects_unknown_file_format():
    with pytest.raises(ValueError):
        Vocabulary.load("vocabulary.txt")


def test_unpickled_tokenizer_is_cached_per_worker(vocabulary):
    assert pickle.loads(pickle.dumps(vocabulary)) is pickle.loads(
        pickle.dumps(vocabulary)
    )


def test_spans_use_code_point_offsets(vocabulary):
    assert list(zip(*vocabulary.spans("café😀 is"))) == [
        (0, 1),
        (1, 3),
        (3, 4),
        (4, 5),
        (4, 5),
        (5, 8),
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(" \n\r\t\x1c\x85\xa0 as'1.é😀"), min_size=5))
def test_splitting_at_spaces_matches_unsplit_tokenization(vocabulary, uncut, texts):
    assert all(
        list(vocabulary.encode(text)) == list(uncut.encode(text)) for text in texts
    )


@pytest.fixture(scope="module")
def uncut(vocabulary) -> RankFile:
    return RankFile(vocabulary.content, f"(?:{vocabulary.pattern})")


def test_round_trips_millions_of_consecutive_spaces(vocabulary):
    text = "a" + " " * 2_500_000 + "b" * 1_200_000
    assert vocabulary.decode(vocabulary.encode(text)) == text
