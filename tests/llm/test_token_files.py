import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatwarden.llm.token_files import read_token_files, write_token_files
from chatwarden.llm.token_format import TokenReader, TokenWriter, pack_bits, unpack_bits
from chatwarden.llm.tokenization import Vocabulary
from tests.llm import corpora


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


@given(st.data(), st.integers(1, 32))
def test_bit_packing_is_contiguous_and_round_trips(data, bits):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=200))
    packed = pack_bits(np.array(ids, np.uint32), bits)
    assert int.from_bytes(packed, "little") == sum(
        n << i * bits for i, n in enumerate(ids)
    )
    assert len(packed) == -(-len(ids) // 64) * 8 * bits
    assert unpack_bits(packed, bits)[: len(ids)].tolist() == ids


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_reader_supports_random_access_by_range_and_document():
    ids = np.arange(1000) % 2**9
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, bits=9)
    writer.add_block(np.array([3, 5]), ids[:301], np.array([1, 300]))
    writer.add_block(np.array([8]), ids[301:], np.array([699]))
    writer.finish()
    content = stream.getvalue()
    reader = TokenReader(pa.BufferReader(content))
    for start, stop in [(0, 0), (0, 1000), (63, 65), (300, 302), (999, 1000)]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(5).tolist() == ids[1:301].tolist()
    with pytest.raises(KeyError):
        reader.document(9)
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(pa.BufferReader(content[:-1]))


def test_documents_round_trip_in_doc_id_order(spark, vocabulary, tmp_path):
    rows = [(n * 37 % 101 - 20, corpora.generate_text(n, n)) for n in range(101)]
    rows += [
        (200, None),
        (201, corpora.generate_text(0, 60_000)),
        (202, "twice"),
        (202, "twice"),
    ]
    output_dir = str(tmp_path / "token files")
    documents_df = corpora.texts(spark, [*rows, (None, "no id")])
    write_token_files(
        documents_df, output_dir, vocabulary, tokens_per_file=900, block_text_bytes=2000
    )
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "token files" / "tokens-0000000-00000-999999.bin").write_bytes(b"half")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    start = 0
    expected = []
    for doc_id, text in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, output_dir).collect())) == expected
    assert len(list((tmp_path / "token files").glob("*.bin"))) > 6
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, output_dir, vocabulary)


def test_empty_input_produces_empty_output(spark, vocabulary, tmp_path):
    write_token_files(corpora.texts(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
