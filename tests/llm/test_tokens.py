import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from cubeflow.llm import rans
from cubeflow.llm.counts import Vocabulary, count_tokens
from cubeflow.llm.encoding import Encoder
from cubeflow.llm.packing import pack_documents
from cubeflow.llm.token_store import read_tokens, write_tokens
from cubeflow.sinks.storage import run_folder

TEXTS = [None, "", " ", "   ", "it's  fine", " lead", "trail ", "a \n b\n  c", "tab\t x", "<|endoftext|> y", "\u00c9t\u00e9 \u0301x \u4f60\u597d", "one two " * 900, "a b", "a b"]
SCHEMA = "doc_id long, text string, start long"


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference(name: str, end: int) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(file(name))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(name):
    encoder = Encoder(file(name))
    texts = [text or "" for text in TEXTS]
    expected = [ids[:-1].tobytes() for ids in reference(name, 0)]
    # All together, then again with their words known, then each alone.
    assert list(encoder.encode(texts)) == list(encoder.encode(texts)) == expected
    assert [next(encoder.encode([text])) for text in texts] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_texts_of_any_characters(name):
    encoder, rng = Encoder(file(name)), random.Random(3)
    # Made up for the test: letters, marks, digits, apostrophes and white space in any order.
    characters = "abAB 's\n\n  .,12e\u0301\u00e9\u00df\u00dc\u0130\u00bf\u00aa\u00b2\u00d7't re ll \t\r\u0085\u03a3\u03c3\u4e2d\ufb01-_^`~"
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 25))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == np.array(whole, "<u4").tobytes(), repr(text)


def test_known_letters_are_not_merged_again(monkeypatch):
    encoder, merged = Encoder(file("word_bpe_49k.json")), []
    first = list(encoder.encode(["stone, \u00e9t\u00e9."]))
    merge = encoder.merges.encode
    monkeypatch.setattr(encoder.merges, "encode", lambda words: merged.extend(words) or merge(words))
    # Other marks around them, none, or capitals make no new words.
    again = list(encoder.encode(["Stone, \u00c9t\u00e9.", "stone \u00e9t\u00e9", "(\u00e9t\u00e9) STONE!"]))
    assert merged == [] and again[0] == first[0]


def test_rans_round_trip_and_checkpoints():
    rng = np.random.default_rng(1)
    ids = (rng.zipf(1.3, 400_000) % 50_000).astype(np.uint32)
    table = rans.Frequencies(*np.unique(ids, return_counts=True))
    for part in (ids, ids[:1], ids[:513], ids[:0]):
        assert (rans.decode(rans.encode(part, table), table) == part).all()
    block, step = rans.encode(ids, table), rans.CHECKPOINT_STEPS * rans.LANES
    assert (rans.decode(block, table, 1, 2) == ids[step : 2 * step]).all() and len(block) < 2 * len(ids)
    with pytest.raises(ValueError):
        rans.decode(block[:-1] + bytes([block[-1] ^ 1]), table)


def test_store_gives_back_all_ids_in_order(spark, docs):
    path = run_folder(spark, "test-tokens")
    write_tokens(docs.repartition(4), path, file("word_bpe_49k.json"), end_id=1)
    found, start = sorted(read_tokens(spark, path).collect()), 0
    for (doc_id, at, ids), expected in zip(found, reference("word_bpe_49k.json", 1), strict=True):
        assert (at, bytes(ids)) == (start, expected.tobytes())
        start += len(expected)


def test_empty_tables(spark, docs):
    path = run_folder(spark, "test-no-tokens")
    write_tokens(docs.limit(0), path, file("word_bpe_49k.json"), end_id=1)
    assert read_tokens(spark, path).count() == 0
    assert pack_documents(docs.limit(0), file("byte_bpe_50k.json"), 0).count() == 0


def test_packing_places_each_token_once(spark, docs):
    many = docs.unionByName(docs.limit(5))
    pieces = pack_documents(many.repartition(3), file("byte_bpe_50k.json"), end_id=0, capacity=64).toPandas()
    ids = reference("byte_bpe_50k.json", 0)
    assert pieces.length.sum() == sum(map(len, ids)) + sum(map(len, ids[:5]))
    for piece in pieces.itertuples():
        own = ids[piece.doc_id]
        assert piece.doc_tokens == len(own) and piece.ids_crc32 == zlib.crc32(own[piece.start : piece.start + piece.length].tobytes())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 64
    assert set(pieces.sequence_id) == set(range(pieces.sequence_id.nunique()))
    assert pieces.sequence_id.nunique() <= pieces.length.sum() // 64 + 2


def test_counts_equal_the_unigram_tokenizer(spark, docs):
    model = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    pieces = [(model.id_to_piece(i), model.get_score(i) if i > 258 else -1e9) for i in range(len(model))]
    unigram = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    vocabulary = Vocabulary(file("piece_bpe_32k.model"))
    words = {w for t in TEXTS for w in (t or "").replace("\u4f60", "").split()} | {"therationing", "disestablishment", "aaaaaaa", "queuxaient", "1234567"}
    for word in words:
        assert vocabulary.pieces_in("\u2581" + word) == len(unigram.encode("\u2581" + word).ids), word
    found = {r.doc.doc_id: r.n_tokens for r in count_tokens(docs, file("piece_bpe_32k.model")).collect()}
    assert found[0] == found[1] == 0 and found[11] >= 1800 and found[12] == found[13] == 2
