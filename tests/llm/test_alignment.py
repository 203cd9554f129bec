"""Token alignment against comparing all tokens of a text, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import alignment
from quarry.llm.queries import vocabulary

TEXTS = [
    None, "", " ", "  two  spaces \n\n", "naïve ﬁne 漢字 \U0001f600", "<|endoftext|> is text", "the the the cat",
    "a▁b has a letter that side b cannot give back", "tab\tand\x00control", "ordinary sentence, nothing odd. " * 40,
]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, groups, links) per text, from the tokenizers themselves."""
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    names = {rank: token for token, rank in alignment.read_ranks(vocabulary("byte_bpe_50k.tiktoken")).items()}

    def piece(token: int) -> bytes:
        name = b.id_to_piece(token)
        return bytes([int(name[3:5], 16)]) if b.is_byte(token) else name.replace("▁", " ").encode()

    found = []
    for text in TEXTS:
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        tokens_a, tokens_b = [names[i] for i in ids_a], [piece(i) for i in ids_b]
        if not text or b"".join(tokens_a) != f" {text}".encode() or b"".join(tokens_b) != f" {text}".encode():
            found.append((0, 0, 0, 0, "", Counter()))
            continue
        spans_a, spans_b = spans(tokens_a), spans(tokens_b)
        links = Counter(
            (i, j) for i, (s, e) in zip(ids_a, spans_a) for j, (t, f) in zip(ids_b, spans_b) if s < f and t < e
        )
        groups, begin = [], 0
        for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
            groups.append("|".join(
                ",".join(str(i) for i, (s, e) in zip(ids, places) if begin <= s and e <= end)
                for ids, places in ((ids_a, spans_a), (ids_b, spans_b))
            ))
            begin = end
        found.append((
            len(ids_a), len(ids_b), len(groups), links.total(), hashlib.sha256(";".join(groups).encode()).hexdigest(), links,
        ))
    return found


@pytest.mark.parametrize("broadcast", [1_000_000, 20])
def test_alignment_matches_a_comparison_of_all_tokens(spark, monkeypatch, expected, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    support = sum((links for *_, links in expected), Counter())
    most = defaultdict(int)
    for (_, b), n in support.items():
        most[b] = max(most[b], n)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = alignment.with_pair_support(
        rows.selectExpr("text", "doc_id", "'x' as pair"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")
    )
    assert {tuple(r) for r in found.collect()} == {
        (i, n_a, n_b, n_groups, n_links, sum(n for p, n in links.items() if support[p] == most[p[1]]),
         sum(n * support[p] for p, n in links.items()), digest)
        for i, (n_a, n_b, n_groups, n_links, digest, links) in enumerate(expected)
    }


def test_pieces_of_any_size_give_the_same_merge():
    pick = random.Random(1)
    a, b = (np.unique([*pick.sample(range(1, 500), 90), 500]) for _ in range(2))
    whole = alignment.merged_ends(a, b, 1000)
    assert whole.overlap.sum() == len(np.union1d(a, b)) and whole.group[-1] == len(np.intersect1d(a, b)) - 1
    for piece in (1, 2, 7, 64):
        assert all((x == y).all() for x, y in zip(alignment.merged_ends(a, b, piece), whole))
