"""Token and repeat operators against the tokenizers themselves and plain searches, on texts made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopflow.llm import alignment, repeats, segments, simple8b, token_files

SCHEMA = "doc_id bigint, text string, n_a int, runs string"  # the last two clash with names the operators use


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(2)
    words = ["The", "sun's", "rise,", "naïve", "日本語", "x1.", "  ", "\n", "\t\n ", "a b", "　", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "🙂", "Kelp", "...", "1234"]
    made = ["".join(pick.choice(words) + pick.choice(["", " ", " ", "  "]) for _ in range(pick.randint(1, 60))) for _ in range(60)]
    return [*made, None, "", " ", "  a", "a  ", "x" * 3000, "has ▁ in it", "word " * 5000, made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 7 % 101, t, 1, "r") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_stretches_give_the_ids_of_whole_texts(texts, name, plain):
    encoder, tokenizer = segments.Encoder(path(name), plain), Tokenizer.from_file(path(name))
    assert encoder.cuts
    tokenizer.encode_special_tokens = plain
    for first, last, ids in encoder(pa.array(texts)):
        for i in range(first, last):
            assert ids.values[ids.bounds[i - first]: ids.bounds[i - first + 1]].tolist() == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids


def test_frequent_stretches_stay_remembered(monkeypatch):
    monkeypatch.setattr(segments, "KEPT_STRETCHES", 100)
    asked = []

    def encode(stretches):
        found = [int(s) for s in stretches.to_pylist()]
        asked.extend(found)
        return segments.Ragged(np.repeat(np.array(found, np.int32), 2), np.arange(len(found) + 1) * 2)

    remembered = segments.Remembered(encode)
    for turn in range(50):
        numbers = [*range(20), *range(100 + turn * 30, 130 + turn * 30)]  # 20 come every time, 30 only once
        ids = remembered(pa.array([b"%d" % n for n in numbers], pa.large_binary()))
        assert ids.values.tolist() == [n for n in numbers for _ in range(2)] and ids.bounds.tolist() == list(range(0, 101, 2))
        assert len(remembered.known) <= 150
    assert len(asked) == len(set(asked))


def test_parts_of_a_chunk_hold_few_stretches(texts):
    chunk = next(segments.segments(pa.array(texts)))
    parts, stretches = list(chunk.parts(50)), chunk.distinct.to_pylist()
    assert len(parts) > 5 and all(len(p.places) <= 50 or p.last == p.first + 1 for p in parts)
    found = [b"".join(stretches[k] for k in p.places[a:b]).decode() for p in parts for a, b in zip(p.bounds[:-1], p.bounds[1:])]
    assert found == [t or "" for t in texts] and [p.first for p in parts] == [0, *[p.last for p in parts[:-1]]]


@pytest.mark.parametrize("top", [1, 2, 900, 49_000, 2**40, 2**64])
@pytest.mark.parametrize("n", [0, 1, 1024, 5000])
def test_packed_values_come_back(top, n):
    values = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
    words, frames = simple8b.pack(values)
    assert (simple8b.unpack(words, frames, n) == values).all()
    if n == 5000:  # one frame alone
        assert (simple8b.unpack(words[frames[2]: frames[3]], frames[2:4] - frames[2], 1024) == values[2048:3072]).all()


def test_token_files_hold_the_corpus_in_order(spark, docs, texts, scratch):
    token_files.write_ids(docs, path("word_bpe_49k.json"), f"{scratch}/ids", end_id=2)
    found = {r.doc_id: r for r in token_files.read_ids(spark, f"{scratch}/ids").collect()}
    tokenizer, start = Tokenizer.from_file(path("word_bpe_49k.json")), 0
    for doc_id, text in sorted(((i * 7 % 101, t) for i, t in enumerate(texts))):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        row = found[doc_id]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_ids(docs.limit(0), path("word_bpe_49k.json"), f"{scratch}/none", end_id=2)
    assert token_files.read_ids(spark, f"{scratch}/none").isEmpty()


def test_alignment_equals_a_search_of_common_ends(docs, texts):
    a_path, b_path = path("byte_bpe_50k.json"), path("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    spell_a = alignment.byte_spellings(segments.Encoder(a_path)).to_pylist()
    spell_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in range(b.get_piece_size()) for p in [b.id_to_piece(i)]]
    aligned = alignment.align(docs, a_path, b_path).cache()
    found, counts, expected = {r.doc_id: r for r in aligned.collect()}, Counter(), {}
    for i, text in enumerate(texts):
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelt = [b"".join(s[t] for t in tokens) for s, tokens in zip((spell_a, spell_b), ids)]
        if spelt[0] != spelt[1] or text and spelt[0] != (" " + text).encode():
            ids = ([], [])
        ends = [dict(zip(np.cumsum([len(s[t]) for t in tokens]).tolist(), range(len(tokens)))) for s, tokens in zip((spell_a, spell_b), ids)]
        groups, links, x, y = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            p, q = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, ids[0][x:p])) + "|" + ",".join(map(str, ids[1][y:q])))
            links.append((ids[0][p - 1] << 32) + ids[1][q - 1])
            x, y = p, q
        row = found[i * 7 % 101]
        assert (row.n_a, row.n_b, row.groups, row.links) == (len(ids[0]), len(ids[1]), ";".join(groups), links)
        counts.update(links)
        expected[row.doc_id] = links
    assert sum(map(bool, expected.values())) > 55
    most = Counter()
    for link, n in counts.items():
        most[link % 2**32] = max(most[link % 2**32], n)
    for row in alignment.link_sums(aligned, alignment.link_counts(aligned), ("doc_id",)).collect():
        links = expected[row.doc_id]
        assert (row.n_best, row.count_sum) == (sum(counts[k] == most[k % 2**32] for k in links), sum(counts[k] for k in links))


def test_links_are_summed_outside_of_python_workers(spark, capsys):
    """Their memory comes on top of the executor's, and grows with the links of all texts in a batch."""
    rows = [(1, [5, 6, 5]), (1, [5, 6, 5]), (None, [6]), (None, []), (2, [2**32 + 5])]
    aligned = spark.createDataFrame(rows, "row int, links array<bigint>")
    sums = alignment.link_sums(aligned, alignment.link_counts(aligned), ("row",))
    assert Counter(map(tuple, sums.collect())) == Counter([(1, 3, 11), (1, 3, 11), (None, 1, 3), (None, 0, 0), (2, 0, 1)])
    sums.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Arrow" not in plan and "Python" not in plan


def runs_by_search(words, least_words, least_periods):
    found = []
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            run = words[start: at + period]
            if at > start and len(run) >= max(least_words, least_periods * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_words, least_periods, window", [(6, 4, 4096), (2, 2, 16), (9, 3, 32)])
def test_runs_equal_a_search_of_all_periods(spark, monkeypatch, least_words, least_periods, window):
    pick, lists = random.Random(window), []
    for _ in range(300):
        words = pick.choices("abcA"[: pick.choice([1, 2, 4])], k=pick.randint(0, 60))
        stretch = pick.choices("abcA", k=pick.randint(1, 13))
        at = pick.randint(0, len(words))
        lists.append(words[:at] + (stretch * 9)[: pick.randint(0, 90)] + words[at:])
    rows = [(i, " \n".join(w), 1, "r") for i, w in enumerate(lists)] + [(300, None, 1, "r")]
    monkeypatch.setattr(repeats, "WINDOW_WORDS", window)
    for words in lists[:40]:  # windows of any size give the same runs
        found = repeats._runs(np.array([ord(w) for w in words], np.uint64), max(1, len(words) // least_periods), least_words, least_periods)
        assert found == runs_by_search(words, least_words, least_periods)
    for row in repeats.find_runs(spark.createDataFrame(rows, SCHEMA), least_words, least_periods).collect():
        words = lists[row.doc_id] if row.doc_id < 300 else []
        expected = runs_by_search(words, least_words, least_periods)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
