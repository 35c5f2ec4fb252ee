from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatwarden.llm.hilbert import hilbert_keys
from chatwarden.llm.packing import assemble_sequences, pack_documents
from chatwarden.llm.queries import packing_vocabulary
from tests.llm import corpora

LANGUAGES = list(corpora.SYLLABLES)
ROWS = [(n, corpora.generate_text(n, 400, LANGUAGES[n % 3])) for n in range(60)]
EDGE_CASE_ROWS = [
    (100, None),
    (101, ""),
    (102, corpora.generate_text(0, 50_000)),
    (104, "same"),
    (103, "same"),
]
REPEATED = (105, "twice over")
UNNAMED = (None, "no id")


@pytest.fixture(scope="module")
def pieces(spark):
    docs = corpora.texts(spark, [*ROWS, *EDGE_CASE_ROWS, REPEATED, REPEATED, UNNAMED])
    return pack_documents(docs, packing_vocabulary(), sequence_length=100)


@pytest.fixture(scope="module")
def in_order(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_reconstruct_every_tokenized_document(in_order):
    tokenizer = Tokenizer.from_str(packing_vocabulary().definition)
    actual = []
    for piece in in_order:
        if piece.start == 0:
            actual.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (actual[-1][0], len(actual[-1][2]))
        actual[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    rows = [*ROWS, *EDGE_CASE_ROWS, REPEATED, REPEATED]
    expected = [(n, [*tokenizer.encode(text or "").ids, 0]) for n, text in rows]
    assert sorted(actual) == sorted((n, len(ids), ids) for n, ids in expected)


def test_all_sequences_but_the_last_are_full(in_order):
    position = 0
    for piece in in_order:
        assert (piece.sequence_id, piece.offset) == divmod(position, 100)
        assert piece.offset + piece.length <= 100
        position += piece.length


def test_similar_documents_are_adjacent_and_ties_break_by_doc_id(in_order):
    doc_order = [piece.doc_id for piece in in_order if piece.start == 0]
    language_changes = sum(
        a % 3 != b % 3 for a, b in pairwise(n for n in doc_order if n < len(ROWS))
    )
    assert language_changes < 15
    assert doc_order.index(104) == doc_order.index(103) + 1


def test_assemble_sequences_concatenates_and_pads_pieces(pieces, in_order):
    *full_sequences, last = sorted(assemble_sequences(pieces, 100).collect())
    padding = b"\0" * (len(last.ids) - 4 * last.n_tokens)
    concatenated = b"".join(sequence.ids for sequence in [*full_sequences, last])
    assert concatenated == b"".join(piece.ids for piece in in_order) + padding
    assert len(last.ids) == 4 * (
        last.n_tokens if last.n_tokens.bit_count() == 1 else 100
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(corpora.texts(spark, []), packing_vocabulary()).isEmpty()
