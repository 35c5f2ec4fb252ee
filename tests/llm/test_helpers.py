import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from chatwarden.llm.tasks import iter_chunks
from chatwarden.llm.tokenization import Vocabulary
from chatwarden.llm.training import labelled_sample, minimise
from chatwarden.llm.words import Words
from tests.llm import corpora

EDGE_CASE_TOKENS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "\x00",
    "\x1f",
    "\x85",
]
EDGE_CASE_TOKENS += [
    "'s",
    "'",
    ".",
    "!",
    "e\N{COMBINING ACUTE ACCENT}",
    "É",
    "ß",
    "Σ",
    "×",
]
EDGE_CASE_TOKENS += ["word", "A", "12", "日本", "😀", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.none() | st.lists(st.sampled_from(EDGE_CASE_TOKENS)).map("".join), min_size=1
)


@given(edge_case_texts)
@settings(deadline=None)
def test_hashes_match_iff_lowercased_words_match(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "") for text in texts]
    lowercased = ["".join(map(str.lower, word)) for words in expected for word in words]
    words = Words(pa.array(texts, pa.string()))
    assert words.per_text.tolist() == list(map(len, expected))
    pairs = set(zip(lowercased, words.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(lowercased)) == len(set(words.hashes()))


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(file):
    vocabulary = Vocabulary.load(file, end_id=7)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @given(edge_case_texts | st.lists(st.text(), min_size=1))
    @settings(deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts
        ]
        ids, lengths = vocabulary.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])
        ] == expected

    assert_encodings_match()
    assert vocabulary.id_bits() == 16


def test_text_is_not_split_for_tokenizer_with_multiword_tokens():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "New York": 1}, unk_token="?"))
    ids, _ = Vocabulary(tokenizer.to_str(), end_id=2).encode(pa.array(["New York"]))
    assert ids.tolist() == [1, 2]


def test_chunking_preserves_rows_and_order():
    texts = ["x" * 5000, None, "", "y" * 300, "z" * 300, "z" * 300]
    batches = [pa.record_batch({"text": texts})]
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, "text", 1024)]
    assert len(chunks) > 2 and sum(chunks, []) == texts


def test_minimise_respects_bounds():
    target = np.array([3.0, -2.0, -1.0])
    curvature = np.array([1.0, 50.0, 0.1])

    def quadratic_objective(point):
        return curvature @ (point - target) ** 2 / 2, curvature * (point - target)

    solution = minimise(
        quadratic_objective,
        3,
        non_negative=np.array([True, True, False]),
        tolerance=1e-12,
    )
    assert solution == pytest.approx([3, 0, -1], abs=1e-4)


def test_labelled_sample_caps_rows_per_class(spark):
    docs = corpora.texts(spark, [(n, "t") for n in [*range(400), 0, 0]]).select(
        "doc_id", "text"
    )
    labels = [(n, int(n < 5)) for n in range(400)] + [(0, 1), (None, 1), (7, None)]
    sample = labelled_sample(
        docs, corpora.make_labels_df(spark, labels), "doc_id", per_class=10
    )
    class_counts = sample.groupBy("label", "weight").count()
    assert corpora.sorted_rows(class_counts) == [(0, 39.5, 10), (1, 1.0, 5)]
