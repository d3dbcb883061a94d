"""Packing, token files and token counts: exact round trips and bounds."""

from __future__ import annotations

import random
import tempfile
import zlib

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from rollcall.llm import token_files
from rollcall.llm.file_tasks import reading_tasks
from rollcall.llm.packing import pack, packing_plan, sequence_tokens, token_pieces
from rollcall.llm.token_counts import count_tokens
from rollcall.llm.token_files import TokenFile, encode_ids, read_token_files, write_token_files
from rollcall.llm.token_ids import encoder, tokenizer_file


def _ids(texts) -> dict[int, list[int]]:
    own = Tokenizer.from_file(tokenizer_file())
    return {i: own.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}


def test_remembered_words_change_no_ids():
    texts = ["", " a", "a  b", "a   b ", "a \n b", "a\n \tb", "x ", "x  ", " \n", "don't  stop\n\nnow  ", None, "é ü  z"]
    texts += ["we'll o'tis 'sx a's. x1y2-é, ß×² жук5! 漢字 a漢 \u00adq a\tb", "we'll re.\nLe we'll x\x00y"]
    texts += ["<|endoftext|>", "a b<|endoftext|> c", "a <|endoftext|>b  c", "a <|endoftext |>"]
    expected = list(_ids(dict(enumerate(texts))).values())
    own = encoder(tokenizer_file())
    assert [np.frombuffer(raw, own.dtype).tolist() for raw in own.encode(texts)] == expected


def test_packed_sequences_hold_every_token(spark, documents, no_documents, texts):
    pieces = token_pieces(documents, tokenizer_file(), 100, 2, keep_ids=True)
    packed = pack(spark, pieces, 100).checkpoint()
    sequences = {row.sequence_id: row.ids for row in sequence_tokens(packed).collect()}
    assert max(map(len, sequences.values())) <= 100
    found = {}
    for row in packed.orderBy("doc_id", "piece").collect():
        part = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == row.ids_crc32 and len(found.setdefault(row.doc_id, [])) == row.start
        found[row.doc_id] += part
    assert found == {i: [*ids, 2] for i, ids in _ids(texts).items()}
    assert pack(spark, token_pieces(no_documents, tokenizer_file(), 100, 2), 100).count() == 0


def test_pipeline_returns_every_token(spark, documents, texts):
    found = {}
    for row in pack_sequences(spark, documents, "").orderBy("doc_id", "piece").collect():
        found.setdefault(row.doc_id, []).extend(row.ids)
    assert found == {i: [*ids, 2] for i, ids in _ids(texts).items()}


def test_packing_plan_wastes_little():
    pick = random.Random(3)
    counts = {length: pick.randint(1, 40) for length in range(1, 101)}
    plan = packing_plan(counts, 100)
    used = {}
    for length, n in counts.items():
        own = plan[plan[:, 0] == length]
        for rank in range(n):
            _, first, each, sequence, offset = own[np.searchsorted(own[:, 1], rank, side="right") - 1].tolist()
            nth = rank - first
            used.setdefault(sequence + nth // each, []).append((offset + nth % each * length, length))
    for parts in used.values():
        parts.sort()
        assert [start for start, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist() and sum(n for _, n in parts) <= 100
    least = max(-(-sum(k * n for k, n in counts.items()) // 100), sum(n for k, n in counts.items() if k > 50))
    assert len(used) <= 1.02 * least


def test_any_id_is_read_directly():
    ids = np.random.default_rng(1).choice(np.array([0, 255, 256, 65535, 65536, 2**32 - 1], np.uint32), 3000)
    stored = TokenFile(encode_ids(ids))
    assert [stored[i] for i in range(0, 3000, 7)] == ids[::7].tolist() and stored.run(511, 1700).tolist() == ids[511:1700].tolist()
    assert len(TokenFile(encode_ids(ids[:0]))) == 0


def test_token_files_round_trip(spark, documents, no_documents, texts):
    files = write_token_files(documents, tempfile.mkdtemp(prefix="tokens-"), tokenizer_file(), end_id=0).checkpoint()
    start, expected = 0, {}
    for i, ids in sorted(_ids(texts).items()):
        expected[i] = (start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))
        start += len(ids) + 1
    assert {row[0]: tuple(row)[1:] for row in read_token_files(files).collect()} == expected
    plan = read_token_files(files)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "doc_ids" not in plan[plan.index("Window"):].split("\n")[1]
    assert write_token_files(no_documents, tempfile.mkdtemp(prefix="tokens-"), tokenizer_file(), 0).count() == 0


def test_counts_are_stitched_over_blocks(spark):
    folder, pick = tempfile.mkdtemp(prefix="ids-"), np.random.default_rng(2)
    files = {"a": pick.integers(0, 9, 400), "b": np.zeros(3), "c": np.ones(50), "d": np.zeros(0), "e": np.r_[np.ones(40), 0]}
    rows, expected = [(None, 8), (f"{folder}/a", None)], set()
    for name, ids in files.items():
        ids.astype("<u2").tofile(f"{folder}/{name}")
        rows.append((f"{folder}/{name}", 2 * len(ids)))
        cuts = [0, *(np.flatnonzero(ids == 0) + 1).tolist()]
        cuts += [len(ids)] * (cuts[-1] < len(ids))
        expected |= {(f"{folder}/{name}", k, a, b - a, ids[b - 1] == 0) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    got = count_tokens(spark, spark.createDataFrame(rows, "path string, n_bytes long"), 0, block_ids=7)
    assert {tuple(row) for row in got.collect()} == expected


def test_file_reads_are_spread(spark):
    assert [reading_tasks(spark, n_parts, 10**6) for n_parts in (0, 1, 3)] == [1, 1, 3]
    assert reading_tasks(spark, 10**6, 10**13) > reading_tasks(spark, 10**6, 10**12) > 1000


def test_runs_of_documents_keep_their_checksums(monkeypatch):
    monkeypatch.setattr(token_files, "_IDS_PER_RUN", 10)
    lengths = [3, 1, 25, 0, 9, 1, 1, 10]
    ids, stops = np.arange(sum(lengths), dtype=np.uint32) * 999, np.cumsum(lengths)
    got = token_files._checksums(TokenFile(encode_ids(ids)), stops)
    assert got == [zlib.crc32(ids[stop - n : stop].tobytes()) for stop, n in zip(stops, lengths)]
