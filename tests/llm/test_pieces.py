import itertools
import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import viterbi
from fitloom.llm.pieces import DEFAULT_MODEL, Codec, PieceModel, encode_documents
from fitloom.llm.queries import encoded_documents
from fitloom.llm.viterbi import StreamingViterbi, Vocabulary
from fitloom.runtime import local_table
from tests.llm.support import make_documents, prose, sorted_rows
from tests.support import frame, read_pandas

PARTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "the",
    "ing",
    "a",
    "aaaa",
    ".",
    ",",
    "***",
    "².",
    "é",
    "😀",
    "𝔘",
    "漢字",
]
TEXTS = st.one_of(
    st.text(),
    st.lists(st.sampled_from([*PARTS, "▁", "<s>", "\0"]), max_size=40).map("".join),
)


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def codec(model):
    return Codec(model)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.proto)


def model_with_overrides(model_dir, proto_fields):
    """Load the default model with appended protobuf fields that override or extend the existing ones."""
    (model_dir / "altered.model").write_bytes(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes() + proto_fields
    )
    return PieceModel(model_dir / "altered.model")


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS)
def test_encode_and_decode_match_sentencepiece(codec, library, text):
    ids = codec.encode(pa.array([text]))[0].as_py()
    assert ids == library.encode(text)
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


@pytest.mark.parametrize("part_length", [1, 7, 1_000])
def test_chunked_input_commits_early_and_matches_sentencepiece(
    codec, library, monkeypatch, part_length
):
    monkeypatch.setattr(viterbi, "MAX_REMEMBERED", 500)
    text = prose(3_000, 0, "bb").replace(" ", "") + "漢字😀 the end"
    normalized = library.normalize(text)
    segmenter = StreamingViterbi(codec.vocabulary)
    ids = []
    for start in range(0, len(normalized), part_length):
        ids += segmenter.feed(normalized[start : start + part_length])
        assert segmenter.pending <= 2 * codec.vocabulary.longest
    assert ids + segmenter.finish() == library.encode(text)


def test_unigram_model_selects_highest_scoring_path(tmp_path):
    unigram = model_with_overrides(tmp_path, b"\x12\x02\x18\x01")
    codec = Codec(unigram)
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram.proto)
    assert not unigram.is_bpe
    for text in [
        "".join(PARTS),
        *(prose(20, seed, "bb").replace(" ", "", seed) for seed in range(20)),
    ]:
        ids = codec.encode(pa.array([text]))[0].as_py()
        assert library.decode(ids) == text
        assert sum(library.get_score(ids)) == sum(
            library.get_score(library.encode(text))
        )


@settings(deadline=None, database=None)
@given(
    st.text("ab", min_size=1, max_size=12),
    st.lists(st.integers(-9, -1), min_size=7, max_size=7),
)
def test_streaming_viterbi_finds_optimal_segmentation(text, scores):
    pieces = ["a", "b", "aa", "ab", "ba", "aba", "bbb"]
    piece_scores = dict(zip(pieces, scores, strict=True))
    split_combinations = (
        splits
        for count in range(len(text))
        for splits in itertools.combinations(range(1, len(text)), count)
    )
    segmentations = (
        [text[start:end] for start, end in itertools.pairwise([0, *splits, len(text)])]
        for splits in split_combinations
    )
    best_score = max(
        sum(map(piece_scores.get, segments))
        for segments in segmentations
        if set(segments) <= set(pieces)
    )
    segmenter = StreamingViterbi(
        Vocabulary(
            {piece: piece_id for piece_id, piece in enumerate(pieces)},
            scores,
            False,
            -1,
            {},
        )
    )
    actual = [
        pieces[piece_id] for piece_id in segmenter.feed(text) + segmenter.finish()
    ]
    assert ("".join(actual), sum(map(piece_scores.get, actual))) == (text, best_score)


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        model_with_overrides(tmp_path, b"\x0a\x07\x0a\x03<x>\x18\x04")


def test_encodes_edge_case_rows(spark, model, library):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a▁b"),
        (None, "twice"),
        (None, "twice"),
        (5, "ab" * 50_000 + " \n"),
    ]
    encoded_df = encode_documents(
        make_documents(spark, rows, clashing=["ids", "encoded"]), model
    )
    expected = [
        (doc_id, ids, len(ids), doc_id != 4)
        for doc_id, text in rows[1:]
        for ids in [library.encode(text)]
    ]
    assert sorted_rows(encoded_df.collect()) == sorted_rows(
        [(1, None, None, None), *expected]
    )
    assert encode_documents(make_documents(spark, []), model).count() == 0


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    rows = enumerate(
        [
            None,
            [],
            [1, *word_ids, 2],
            [*word_ids, 0, None, -1, 10**6],
            [library.piece_to_id("<0xFF>")],
        ]
    )
    decoded = (
        local_table(spark, rows, "id int, ids array<int>")
        .select("id", model.decode("ids"))
        .collect()
    )
    assert [text for _, text in sorted(decoded)] == [
        None,
        "",
        "word",
        "word" + " ⁇ " * 4,
        "�",
    ]


def test_job_matches_sentencepiece(spark, data_dir, library):
    actual = frame(encoded_documents(spark, data_dir).dropna(), "doc_id")
    texts = (
        read_pandas(data_dir, "documents").sort_values("doc_id").text.dropna().tolist()
    )
    assert list(map(list, actual.ids)) == library.encode(texts)
    assert actual.round_trip.all()
