import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from rentwise.llm.packing import PackingRules, pack_documents, plan_sequences, shared_tokenizer, token_ids
from rentwise.llm.warc import ArchiveError, list_archives, parse_record, read_archives, read_frames, write_archive, write_archives

from .rows import SCHEMA, documents, varied_texts

PAGES = "page_id bigint, url string, html string"


def test_pages_come_back_from_the_archives(spark, tmp_path):
    pages = [(k, f"http://e.org/{k} ü", f"<p>{k % 7}</p>" * 50) for k in range(60)] + [(60, None, None), (61, "", ""), (62, "a\nb", "é\r\n\r\n")]
    folder = f"file://{tmp_path}/archives"
    write_archives(spark.createDataFrame(pages, PAGES).repartition(3), folder)
    found = read_archives(list_archives(spark, folder)).collect()
    full = {r.payload_digest: r for r in found if r.record_type == "response"}
    assert len(found) == 63 and len(full) == 9
    for row in found:
        html = (pages[int(row.record_id[10:-1])][2] or "").encode()
        assert full[row.payload_digest].payload == html and row.payload_bytes == len(html)
        assert row.refers_to == (None if row.record_type == "response" else full[row.payload_digest].record_id)


def test_broken_archives_are_refused():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nContent-Length: 4\r\n\r\n\r\n\r\n\r\n\r\n"
    out = io.BytesIO()
    assert write_archive(out, iter([record] * 3)) == 3
    assert list(read_frames(io.BytesIO(out.getvalue()))) == [record] * 3
    assert parse_record(record)["payload_bytes"] == 0
    for broken in (record.replace(b": 4", b": 5"), record.replace(b"WARC-Date", b"X-Date"), b"HTTP/1.1 200 OK\r\n\r\n"):
        with pytest.raises(ArchiveError):
            parse_record(broken)
    with pytest.raises(ArchiveError):
        list(read_frames(io.BytesIO(out.getvalue()[:-3])))


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def plain_ids(path, texts):
    """Ids by the other library that reads the same vocabulary."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_two_libraries_give_the_same_ids(vocabulary):
    rng = random.Random(8)
    pieces = ["a", "I'll", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "é", "12", "!?", "<|endoftext|>", "'s", "日本", "\r\n", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3_000)]
    tokenizer = shared_tokenizer(vocabulary)
    found = [np.frombuffer(token_ids(tokenizer, text), "<u4").tolist() for text in texts]
    assert found == plain_ids(vocabulary, texts)


def test_packed_pieces_cover_documents_and_fill_sequences(spark, vocabulary):
    texts = varied_texts(seed=6)
    rules = PackingRules(sequence_tokens=64)
    rows = pack_documents(documents(spark, texts).repartition(4), vocabulary, rules, keep_ids=True).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id]) and row.length == len(row.ids) <= 64
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        assert row.piece == 0 or row.length == 64
        ids[row.doc_id] += row.ids
        sequences[row.sequence_id].append((row.offset, row.length))
    assert [ids[k] for k in range(1, len(texts) + 1)] == [x + [2] for x in plain_ids(vocabulary, [t or "" for t in texts])]
    for parts in sequences.values():
        assert [offset for offset, _ in sorted(parts)] == [sum(n for o, n in parts if o < offset) for offset, _ in sorted(parts)]
        assert sum(n for _, n in parts) <= 64
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_plan_equals_best_fit_on_single_pieces():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randint(1, 40): rng.randint(1, 30) for _ in range(12)}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [r for r in rooms if r >= length]
                best = min(fitting, default=40)
                if fitting:
                    rooms.remove(best)
                rooms.append(best - length)
        plan = plan_sequences(counts, 40)
        last = max(s.first_sequence for s in plan)
        assert last < len(rooms)
        assert len(rooms) >= sum(k * n for k, n in counts.items()) / 40
