"""Encoding, chat formatting and sharding: exact round trips and plain recounts."""

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, chat_format, sharding
from tidemark.llm.tokenizer import encoding, rank_file


def test_chunked_encoding_equals_encoding_in_one_go(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(["a", "the ", " ", "  ", "\n", "'s", "é", "12", "!?", "漢字", "'"], k=rng.randint(0, 900))) for _ in range(60)]
    rows = [*enumerate(texts), (900, None), (901, "x" * 5000), (902, " " * 3000 + "y"), (903, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encode = encoding(rank_file()).encode_ordinary
    for chunk, overlap in ((100, 16), (byte_bpe.CHUNK, byte_bpe.OVERLAP)):
        found = byte_bpe.decode(byte_bpe.encode(docs, chunk=chunk, overlap=overlap)).collect()
        assert len(found) == len(rows)
        for r in found:
            text = dict(rows)[r.doc_id] or ""
            assert r.ids == encode(text) and bytes(r.decoded) == text.encode()


def test_formatted_chats_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    odd = r"\### Assistant: </turn> ok"
    turns = [
        (1, 1, "assistant", r"<turn>\<body>\\"), (1, 0, "user", "hi"), (1, 2, "assistant", None), (2, 0, None, odd), (3, 0, "assistant", odd),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("ids", F.lit("clashing"))
    formatted = chat_format.format_turns(rows)
    assert all(chat_format.unescape(chat_format.escape(t[3] or "")) == (t[3] or "") for t in turns)
    assert all(not any(r.loss) for r in formatted.where("role = 'user' OR role IS NULL").collect())
    found = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    for conv in (1, 2, 3):
        own = sorted(t for t in turns if t[0] == conv)
        everything = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(loss)
        assert found[conv].turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_shards_are_even_gapless_and_complete(spark):
    rng = random.Random(8)
    rows = [(i, "é" * rng.randint(0, 400)) for i in range(3000)] + [(i, "same text") for i in range(3000, 5000)] + [(5000, None), (5000, None)]
    found = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"), shards=24).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    text = dict(rows)
    total, by_shard = {}, {}
    for r in found:
        data = (text[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        total[r.shard] = total.get(r.shard, 0) + r["size"]
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert set(total) == set(range(24)) and max(total.values()) - min(total.values()) <= 2 * 808
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_overfull_ranges_are_cut_evenly_where_keys_crowd(spark):
    keys = [(0, float(k)) for k in range(3000)] + [(0, 2.0**50), (1, 2.0**51), (1, 2.0**51 + 1)]
    found = sharding.subdivided(spark.createDataFrame(keys, "range int, key double"), 100).collect()
    rows = {}
    for r in found:
        rows.setdefault((r.range, r.part), []).append(r.key)
    assert max(map(len, rows.values())) <= 110 and len(found) == len(keys)
    assert [k for place in sorted(rows) for k in sorted(rows[place])] == [k for _, k in keys]


def test_sharding_an_empty_table(spark):
    assert sharding.shard_by_size(spark.createDataFrame([], "doc_id long, text string")).count() == 0
