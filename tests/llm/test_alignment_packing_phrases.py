"""Token alignment, packing and phrases against plain versions, on small tables with odd rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parkline.llm import jobs, packing, phrases, token_alignment

TEXTS = [None, "", " ", "a", "don't  stop\n\nÀ la carte　x 42!", "tab\tand ▁ mark", "tab\tand more <|endoftext|> text <s>", "x" * 3000,
         "one two three. One TWO three, one two three four", "one two three four one two " * 700, "é ae\x00 \x85 🙂🙂 fin "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 3 == 0 else "und" if k % 3 == 1 else "xx", k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, "one two", "xx", 1)], "doc_id long, text string, lang string, n_words long").repartition(4)


def test_alignment_against_a_plain_walk(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte = token_alignment._byte_level_bytes()
    want, links = {}, {}
    for text in {row.text for row in docs.collect()}:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spelt = [bytes(byte[c] for c in first.id_to_token(i)) for i in a], [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or any(b"".join(side) != f" {text}".encode() for side in spelt):
            want[text], links[text] = (0, 0, ""), []
            continue
        ends = [np.cumsum([*map(len, side)]).tolist() for side in spelt]
        groups, at, links[text] = [], (0, 0), []
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[at[0] : to[0]])) + "|" + ",".join(map(str, b[at[1] : to[1]])))
            links[text].append((a[to[0] - 1], b[to[1] - 1]))
            at = to
        want[text] = len(a), len(b), ";".join(groups)
    assert want["tab\tand ▁ mark"] == (0, 0, "")
    encoded = token_alignment.encode_twice(docs, *files, columns=("doc_id", "text"))
    found = token_alignment.align(encoded, *files).collect()
    assert len(found) == docs.count() and all((row.n_a, row.n_b, row.groups) == want[row.text] for row in found)
    counts = Counter(link for row in found for link in links[row.text])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    texts = {row.row: row.text for row in found}
    for share in (1e-6, 0.01, 1.0):
        for row in token_alignment.count_links(encoded, *files, least_share=share).collect():
            own = links[texts[row.row]]
            assert (row.n_links, row.n_best, row.count_sum) == (len(own), sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own))


def test_ids_to_align_take_no_more_bytes_than_they_need(docs):
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    encoded = token_alignment.encode_twice(docs, *files)
    sizes = {row.row: (len(row.first_ids), len(row.second_ids)) for row in encoded.collect()}
    assert all(sizes[row.row] == (2 * row.n_a, 2 * row.n_b) for row in token_alignment.align(encoded, *files).collect())


@pytest.mark.parametrize("size", [16, 2048])
def test_packed_pieces_hold_all_tokens_without_gaps(docs, size):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("word_bpe_49k.json")
    public = Tokenizer.from_file(path)
    public.encode_special_tokens = True
    rows = packing.pack_documents(docs, path, size, columns=("doc_id", "text")).collect()
    want = Counter()
    for row in docs.collect():
        ids = [*public.encode(row.text or "", add_special_tokens=False).ids, 0]
        want.update((row.doc_id, k // size, k, tuple(ids[k : k + size])) for k in range(0, len(ids), size))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.tokens, "<i4").tolist())) for r in rows) == want
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        assert [offset for offset, _ in sorted(places)] == np.cumsum([0, *(length for _, length in sorted(places))])[:-1].tolist()
        assert sum(length for _, length in places) <= size
    assert len(sequences) <= -(-sum(r.length for r in rows) // size) + 1


def test_plans_fill_sequences():
    lengths = np.clip(np.random.default_rng(3).lognormal(5, 1, 20_000).astype(int), 1, 500)
    _, sequences = packing.packing_plan(dict(Counter(lengths.tolist())), 500)
    assert sequences <= 1.001 * lengths.sum() / 500 + 1
    assert packing.packing_plan({}, 500)[1] == 0 and packing.packing_plan({300: 7}, 500)[1] == 7


@pytest.mark.parametrize("least", [2, 3, 700])
def test_phrases_against_plain_counts(docs, least):
    found, sizes = defaultdict(Counter), Counter()
    for row in docs.collect():
        text = "".join(c.lower() if c.isascii() else c for c in row.text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[row.lang or "und"] += len(words)
            found[row.lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    want = set()
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        held = {longer[i : i + k] for longer, b in frequent.items() for k in range(2, len(longer)) for i in range(len(longer) - k + 1) if b >= counts[longer[i : i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in held:
                score, _, left, right = min((1000 * a * sizes[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        want |= {(lang, k, p.decode(), -a, left, right, sizes[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:5], 1)}
    got = phrases.rank_phrases(*phrases.count_phrases(docs, least), most=5).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    encoded = token_alignment.encode_twice(none, *files)
    assert token_alignment.align(encoded, *files).count() == token_alignment.count_links(encoded, *files).count() == 0
    assert packing.pack_documents(none, jobs.tokenizer_file("word_bpe_49k.json")).count() == 0
    assert phrases.rank_phrases(*phrases.count_phrases(none)).count() == 0
