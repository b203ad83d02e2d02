import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabledeps.llm import byte_bpe
from tabledeps.llm.token_alignment import align_tokenizers, common_ends, cut_merge, documents_aligned

# Texts made up for the test, some with the strings of special tokens.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick  brown\tfox\r\njumps over 1234567 dogs!!!",
    "Grüße, naïve café; 你好世界 🙂🙂",
    "a <|endoftext|> b <s> c </s> <unk> <0x41>",
    "untranslatability counterrevolutionaries " * 30,
    "x▁y is changed by one tokenizer",
    "\x00 control \x1f",
    " ",
    "\n\n",
    "",
    None,
    "The quick brown fox jumps over the lazy dog.",
    "the " * 30000,
]


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain_groups(text, encoders):
    """The groups of one text: lists of ids of both sides."""
    if not text:
        return []
    a = encoders[0].encode(" " + text, add_special_tokens=False).ids
    b = encoders[1].encode(text)
    of_a = byte_bpe.load().bytes_of
    name = encoders[1].id_to_piece
    of_b = lambda i: bytes([int(name(i)[3:5], 16)]) if encoders[1].is_byte(i) else name(i).replace("▁", " ").encode()
    bytes_a, bytes_b = [of_a[i] for i in a], [of_b(i) for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        from_i, from_j, x, y = i, j, len(bytes_a[i]), len(bytes_b[j])
        i, j = i + 1, j + 1
        while x != y:
            if x < y:
                x, i = x + len(bytes_a[i]), i + 1
            else:
                y, j = y + len(bytes_b[j]), j + 1
        groups.append((a[from_i:i], b[from_j:j]))
    return groups


def plain_rows(texts, encoders):
    groups = [plain_groups(t, encoders) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for g, found in zip(groups, links):
        yield (
            sum(len(a) for a, _ in g),
            sum(len(b) for _, b in g),
            len(g),
            sum(found.values()),
            sum(n for (x, y), n in found.items() if count[x, y] == highest[x]),
            sum(n * count[pair] for pair, n in found.items()),
            ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
        )


def test_alignment_matches_plain_python(spark, encoders):
    rows = [(i, t, 3, "x") for i, t in enumerate(TEXTS)] + [(None, "lazy dogs", 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, groups string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs).collect()}
    want = list(plain_rows([r[1] for r in rows], encoders))
    assert {r[0]: w for r, w in zip(rows, want)} == got
    assert got[5] == (0, 0, 0, 0, 0, 0, "")
    assert align_tokenizers(docs.limit(0)).count() == 0


def test_documents_have_digests_of_their_groups(spark, encoders, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in documents_aligned(spark, scratch).collect()}
    for i, want in enumerate(plain_rows(TEXTS, encoders)):
        assert got[i] == (*want[:-1], hashlib.sha256(want[-1].encode()).hexdigest() if want[-1] else "")


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge_find_all_common_ends(piece):
    pick = np.random.default_rng(piece)
    for size in (0, 1, 5, 60, 500):
        a, b = (np.unique(pick.integers(0, 2 * size + 1, n)) for n in (size, size // 2))
        cut_a, cut_b = cut_merge(a, b, piece)
        assert (np.diff(cut_a + cut_b)[:-1] == piece).all()
        in_a, in_b = common_ends(a, b, piece)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_very_long_white_space_is_encoded(encoders):
    for text in (" " * 2_000_000, "a" + "\n" * 1_200_000 + "b", "a b" + " \t" * 600_000 + " c  d", "x" + " " * 900_000 + "\x1fy"):
        assert byte_bpe.load().encode(text).tolist() == encoders[0].encode(text, add_special_tokens=False).ids
