"""Token files and counts against the tokenizers library."""

import os
import random

import numpy as np
import pytest

from tavola.llm import token_files
from tavola.llm.pieces import PieceCache, as_uint32, byte_letters, in_byte_letters, load_tokenizer
from tavola.llm.token_counts import token_counts
from tavola.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def texts(prose):
    return [None, "", " ", "\n\n", "a  b\tc\r\n d ", "it's 12 %　x\xa0y", "  <|endoftext|> \x85<|endoftext|>b ",
            "x" * 500, prose(1, 20_000), prose(2, 30), prose(2, 30), "𝄞 ñandú"]


def ids_of(path, text):
    return load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_like_whole_texts(tokenizer_path):
    rng = random.Random(1)
    parts = ["a", "b", " ", " ", "\n", "\t", "é", "\x1c", "\x85", "\xa0", "　", "'s", "<|endoftext|>", "12", "!",
             "𝄞", "\r", "\x0b", "'"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(5_000)]
    tokenizer = load_tokenizer(tokenizer_path)
    cache = PieceCache(tokenizer, as_uint32)
    for text, got in zip(texts, cache.of_texts(texts)):
        assert b"".join(got) == as_uint32(tokenizer.encode(text, add_special_tokens=False).ids)


def test_new_pieces_are_found_without_reading_the_whole_cache(tokenizer_path):
    class Unread(PieceCache):
        def __iter__(self):
            raise AssertionError("all remembered pieces were read")

    cache = Unread(load_tokenizer(tokenizer_path), len)
    assert cache.of_texts(["a b", "a c"]) == [[1, 1], [1, 1]] and len(cache) == 3


def test_known_pieces_are_looked_up_once(tokenizer_path):
    looked_up = []

    class Counted(PieceCache):
        def get(self, piece):
            looked_up.append(piece)
            return super().get(piece)

        def __getitem__(self, piece):
            looked_up.append(piece)
            return super().__getitem__(piece)

        def __contains__(self, piece):
            looked_up.append(piece)
            return super().__contains__(piece)

    cache = Counted(load_tokenizer(tokenizer_path), len)
    cache.of_texts(["a b"])
    looked_up.clear()
    assert cache.of_texts(["a b b"]) == [[1, 1, 1]] and looked_up == ["a", " b", " b"]


def test_texts_are_cut_before_spaces_only(tokenizer_path):
    cache = PieceCache(load_tokenizer(tokenizer_path), as_uint32)
    assert cache.pieces("a  b\n\nc\td \t") == ["a", "  b", "\n\nc", "\td", " \t"]
    for text in ("a \0b  c", "\0", " \0 \n", "x" * 100 + "\n" + "y" * 100):
        assert b"".join(cache.of_texts([text])[0]) == as_uint32(ids_of(tokenizer_path, text))


def test_new_words_skip_the_cutting_of_texts(tokenizer_path):
    class Unused:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, pieces, **options):
            assert not pieces, "words went through the whole tokenizer"

    text = "Ünder the tree..,"
    tokenizer = load_tokenizer(tokenizer_path)
    got = PieceCache(Unused(tokenizer), as_uint32).of_texts([text])
    assert b"".join(got[0]) == as_uint32(tokenizer.encode(text, add_special_tokens=False).ids)


def test_new_words_are_spelled_in_one_step():
    words, letters = [" tree", "Ünder", "", " ɏñ"], byte_letters()
    assert in_byte_letters(words) == ["".join(letters[byte] for byte in word.encode()) for word in words]
    assert in_byte_letters(words)[0] == "Ġtree"


@pytest.mark.parametrize("most", [1, 300, 70_000, 2**32])
def test_ids_survive_the_code(most):
    rng = np.random.default_rng(most)
    for size in (0, 1, 2, 3, 4, 5, 100_001):
        ids = rng.integers(0, most, size, dtype=np.uint32)
        assert (decode_ids(size, *encode_ids(ids)) == ids).all()


@pytest.mark.parametrize("block_ids", [100, 500_000])
def test_files_give_back_every_document(spark, documents, texts, tokenizer_path, tmp_path, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    docs = documents([(i * 5 % 12, t) for i, t in enumerate(texts)]).selectExpr("*", "1 as start").repartition(3)
    write_token_files(docs, tokenizer_path, 2, str(tmp_path / "ids"))
    start = 0
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect())
    assert len(got) == 12
    for row in got:
        want = [*ids_of(tokenizer_path, texts[row.doc_id * 5 % 12]), 2]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(want), as_uint32(want))
        start += len(want)
    write_token_files(docs.where("false"), tokenizer_path, 2, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_counts(spark, documents, texts, tokenizer_path):
    df = documents([*enumerate(texts), (None, "a")]).selectExpr("*", "1 as n_bytes", "2 as n_tokens")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(df, tokenizer_path).collect()}
    want = {i: (len((t or "").encode()), len(ids_of(tokenizer_path, t))) for i, t in enumerate(texts)}
    assert got == want | {None: (1, 1)}
    assert token_counts(df.where("false"), tokenizer_path).collect() == []
