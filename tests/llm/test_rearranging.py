"""Fill-in-the-middle, conversation repair and sharding, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationlake.llm import fill_in_middle, queries, shards, turn_repair

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly_arranged(text, a, b, form):
    text = text or ""
    tokens = TOKEN.findall(text)
    low, high = sorted(x % (len(tokens) + 1) for x in (a or 0, b or 0))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or form in (None, "plain") or re.search("<[PSM]>", text):
        return len(tokens), "plain", text, None, None
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), form, output, len(prefix), len(middle)


@pytest.mark.parametrize("block", [5, 1 << 22])
def test_texts_are_rearranged_and_put_back(monkeypatch, block):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", block)
    rng = random.Random(1)
    for _ in range(500):
        n = rng.randint(0, 6)
        texts = [rng.choice([None, "", "".join(rng.choice("ab <PSM>é你😀\n\x1c") for _ in range(rng.randint(0, 12)))]) for _ in range(n)]
        draws = [[rng.randrange(1 << 32) for _ in range(n)] for _ in range(2)]
        forms = [rng.choice(["plain", "psm", "spm"]) for _ in range(n)]
        found = fill_in_middle.arranged(pa.array(texts, pa.string()), [np.array(x, np.int64) for x in draws], np.array(forms, str))
        assert [tuple(x.values()) for x in found.to_pylist()] == [plainly_arranged(*x) for x in zip(texts, *draws, forms)]
        back = fill_in_middle.put_back(found.field("output"), np.array(found.field("form").to_pylist(), str))
        assert back.to_pylist() == [text or "" for text in texts]


def test_rearranged_columns_with_odd_rows(spark):
    rows = [("one two three", 1, 2, "psm"), ("one two three", 1, 2, "psm"), (None, 1, 2, "spm"), ("a b", None, None, None), ("word " * 300_000, 7, 9, "spm"), ("has <S> in it", 1, 2, "psm")]
    frame = spark.createDataFrame(rows, "text string, a long, b long, form string").withColumn("output", F.lit("mine"))
    found = frame.select("*", fill_in_middle.fill_in_middle("text", "a", "b", "form").alias("x")).withColumn("back", fill_in_middle.restored("x.output", "x.form"))
    assert sorted(map(str, (tuple(r.x) for r in found.collect()))) == sorted(str(plainly_arranged(*row)) for row in rows)
    assert found.where("back <> coalesce(text, '')").count() == 0
    assert found.where("false").count() == 0


def test_restoring_refuses_a_text_without_its_marks():
    with pytest.raises(ValueError, match="mark"):
        fill_in_middle.put_back(pa.array(["<P>a<S>b"]), np.array(["psm"]))


def test_rearranged_documents_keep_their_texts(spark, workdir):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "a b c d e", "Ünï 你好 😀. <M>"] * 5)] + [(None, "x y")], "doc_id long, text string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    found = queries.rearranged_texts(spark, workdir).collect()
    assert Counter(r.restored_sha256 for r in found) == Counter(digest(r.text) for r in docs.collect())
    assert all((r.form == "plain") == (r.output_sha256 == r.restored_sha256) == (r.prefix_chars is None) for r in found)


# --- conversations


def every_repair(messages):
    """The cheapest of all edits, trying them all; at most two added messages in a row can be of use."""
    best = None

    def go(i, roles, cost, audit, added):
        nonlocal best
        if best and cost > best[0]:
            return
        if 2 * i == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if added < 2:
            for role in "ua":
                go(i, roles + role, cost + 3, audit + "I", added + 1)
        if 2 * i < len(messages):
            role, fault = messages[2 * i : 2 * i + 2]
            go(i + 1, roles, cost + 4, audit + "D", 0)
            if fault not in "br":
                extra = 3 if fault == "t" else 0
                go(i + 1, roles + role, cost + extra, audit + "K", 0)
                for other in "ua":
                    go(i + 1, roles + other, cost + 3 + extra, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best


def test_no_edits_are_cheaper():
    rng = random.Random(2)
    for _ in range(80):
        messages = "".join(rng.choice("suaau-") + rng.choice("...trb") for _ in range(rng.randint(0, 4)))
        assert turn_repair.cheapest_edits(messages)[:2] == every_repair(messages), messages


def test_long_conversations_are_searched_in_good_time():
    cost, audit, _ = turn_repair.cheapest_edits("u.u.a.at" * 5_000)
    assert len(audit) >= 20_000 and cost > 0


def test_conversations_are_mended(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"),
        (3, None, None, None), (3, 5, "tool", " \n"), (None, 1, "assistant", "Alone."),
    ]  # made-up turns
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("row", F.lit("mine"))
    repairs = turn_repair.repair(frame)
    found = {r[0]: tuple(r[1:]) for r in repairs.conversations.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "IK")}
    mended = {r.conv_id: r.sha256 for r in turn_repair.transcript_digests(repairs.messages).collect()}
    expected = {1: "system:Be brief.\nuser:Hello?\nassistant:Hi.", 2: "user:One.\nassistant:Two", None: "user:\nassistant:Alone."}
    assert mended == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in expected.items()}
    empty = turn_repair.repair(frame.where("false"))
    assert empty.conversations.count() == empty.messages.count() == 0


def test_a_conversation_over_many_partitions(spark):
    """Made-up turns of one conversation, with one text in a third of them."""
    n = 3000
    turns = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id % 3 = 0, 'Same.', concat('Turn ', id, '.')) as text")
    repairs = turn_repair.repair(turns)
    row = repairs.conversations.first()
    signature, seen = "", set()
    for r in turns.orderBy("turn").collect():
        signature += r.role[0] + ("r" if (r.role, r.text) in seen else ".")
        seen.add((r.role, r.text))
    cost, audit, _ = turn_repair.cheapest_edits(signature)
    assert (row.duplicate, row.cost, row.audit) == (signature.count("r"), cost, audit)
    lines = [f"{r.role}:{r.text}" for r in repairs.messages.orderBy("step").collect()]
    assert turn_repair.transcript_digests(repairs.messages).first().sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


# --- shards


def test_a_new_shard_takes_records_only_into_itself(spark):
    keys = spark.range(20_000).union(spark.sql("select null"))
    found = keys.select(shards.shard_of("id", [1] * 9).alias("before"), shards.shard_of("id", [1] * 10).alias("after"), shards.shard_of("id", [1, 0, 3]).alias("weighted"))
    rows = found.collect()
    moved = [r for r in rows if r.before != r.after]
    assert all(r.after == 9 for r in moved) and 1700 < len(moved) < 2300
    held = Counter(r.weighted for r in rows)
    assert set(held) == {0, 2} and 2.7 < held[2] / held[0] < 3.3
    assert min(Counter(r.before for r in rows).values()) > 2000


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_shards_need_weight(weights):
    with pytest.raises(ValueError, match="weights"):
        shards.shard_of("id", weights)


def test_slots_have_no_gaps_whatever_repeats(spark, monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_RECORDS", 64)
    records = spark.range(0, 5000, 1, 7).selectExpr("if(id % 3 = 0, null, id) as key", "'mine' as place", "id % 5 as rank").withColumn("shard", shards.shard_of("key", [1] * 4))
    found = shards.with_slots(records)
    assert found.columns == ["key", "place", "rank", "shard", "slot"]
    for shard, slots in found.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect():
        assert slots == list(range(len(slots)))
    assert found.drop("slot").exceptAll(records).count() == 0 == records.exceptAll(found.drop("slot")).count()
    assert shards.with_slots(records.where("false")).count() == 0
