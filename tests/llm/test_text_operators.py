"""The text operators on small made-up rows, against brute force, exact round trips and other libraries."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlake.llm import (
    byte_bpe, components, decontaminate, domain_scores, metric_tree, page_language, personal_data, quality, queries, quotations, simhash, token_files,
)
from stationlake.llm.tagger import Tagger

WORDS = "the of and river stone light Été straße water under over moon paper glass seven north".split()
#: Rows that are easy to get wrong: nulls, blanks, one word, repeated rows, a long text, other scripts.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "Ünïcode 你好 😀 words", "x" * 70_000, "long " * 40_000, "a\x1cb\x85c d"]


def texts(spark, rows, **more):
    """Documents with a column of every name that the operators use themselves."""
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    clashing = ("key", "print", "node", "root", "ids", "overlap", "n_hit", "spans", "start", "score", "label", "id")
    return frame.withColumns({name: F.lit("mine") for name in clashing})


def some_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


# --- near duplicates


def plain_simhash(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_its_definition():
    rng = random.Random(1)
    for text in [*ODD_TEXTS[:6], "A B c D e", *(some_text(rng, rng.randint(1, 60)) for _ in range(30))]:
        assert simhash.simhash(text, 3) == plain_simhash(text, 3)


def test_close_fingerprints_always_share_a_key():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a = rng.integers(0, 1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(rng.integers(2))
        flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))
        rows, keys = simhash.candidate_keys(np.array([a, a ^ np.uint64(flips)]))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


@pytest.mark.parametrize("group_rows", [simhash.GROUP_ROWS, 7])
def test_linked_fingerprints_connect_like_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)  # 7: groups are compared part by part
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for seed in list(prints)[:6]:  # dense groups and chains
        for _ in range(40):
            seed = (seed if rng.random() < 0.5 else rng.choice(list(prints))) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(seed)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"))
    roots = dict(map(tuple, components.connected_components(links).collect()))
    parent = {p: p for p in signed}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, x), (b, y) in combinations(zip(prints, signed), 2):
        if (a ^ b).bit_count() <= 3 and find(x) != find(y):
            low, high = sorted((find(x), find(y)))
            parent[high] = low
    assert {p: roots.get(p, p) for p in signed} == {p: find(p) for p in signed}


def test_near_duplicates_on_odd_rows(spark):
    found = simhash.near_duplicates(texts(spark, ODD_TEXTS), 3).toPandas().set_index("doc_id")
    assert len(found) == len(ODD_TEXTS)
    assert found.component_id[[0, 1, 2]].tolist() == [0, 0, 0] and found.fingerprint[0] == "0" * 16
    assert found.component_id[[3, 4]].tolist() == [3, 3]
    assert simhash.near_duplicates(texts(spark, []), 3).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 1000 + i) for i in range(300)] + [(5, 5)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {found[i] for i in range(100, 161)} == {100} and {found[1000 + i] for i in range(300)} == {7} and 5 not in found


# --- benchmark passages


@pytest.mark.parametrize("block_chars", [decontaminate.BLOCK_CHARS, 200])
def test_benchmark_overlap_equals_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)  # 200: the benchmark is matched in blocks
    rng = random.Random(4)
    items = [some_text(rng, n) for n in (1, 3, 6, 13, 14, 30, 30, 40)] + [None, "", "...", "the the the the the the the the the the the the the the the"]
    rows = list(ODD_TEXTS)
    for _ in range(40):
        item = (rng.choice(items[2:8])).split()
        cut = item[rng.randint(0, 3) :]
        rows.append(" ".join([some_text(rng, rng.randint(0, 20)), ", ".join(cut).upper() if rng.random() < 0.3 else " ".join(cut), some_text(rng, 5)]))
    rows.append("the " * 50)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = texts(spark, rows)
    found = docs.select("doc_id", decontaminate.benchmark_overlap(docs, benchmark).alias("o")).select("doc_id", "o.*").toPandas().set_index("doc_id")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(rows):
        own, hit, ids = words(text), set(), set()
        if len(own) > 10_000:
            continue
        for item, other in enumerate(map(words, items)):
            size = min(13, len(other))
            windows = {tuple(other[k : k + size]) for k in range(len(other) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids.add(str(item))
        assert (found.n_words[i], found.n_hit[i], list(found.item_ids[i])) == (len(own), len(hit), sorted(ids))


def test_empty_benchmark_matches_nothing(spark):
    docs = texts(spark, ["some words"])
    none = spark.createDataFrame([], "item_id long, text string")
    assert docs.select(decontaminate.benchmark_overlap(docs, none).alias("o")).first().o.n_hit == 0


# --- tokens


def test_token_files_return_the_tokenizers_ids(spark, workdir):
    definition = token_files.tokenizer_definition(spark, queries.tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(5)
    rows = [*ODD_TEXTS, "it's we'LL 'tis 12,5 a€, é́, İstanbul ΣΑΣ", *("".join(rng.choices("aZé'’.,12 \n\x1fß你-", k=80)) for _ in range(200))]
    files = token_files.write_token_files(texts(spark, rows), f"file://{workdir}/ids", definition, 2)
    found = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    start, library = 0, Tokenizer.from_str(definition)
    for i, text in enumerate(rows):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == expected and found[i].start == start
        start += len(expected)
    assert token_files.read_token_files(token_files.write_token_files(texts(spark, []), f"file://{workdir}/none", definition, 2)).count() == 0


def test_planes_keep_texts_longer_than_a_chunk(tmp_path, monkeypatch):
    import pyarrow.fs

    monkeypatch.setattr(token_files, "CHUNK_IDS", 10)
    rows = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate([3, 0, 25, 10, 1])]
    store = pyarrow.fs.LocalFileSystem()
    writer = token_files.PlaneWriter(store.open_output_stream(str(tmp_path / "x")))
    for row in rows:
        writer.add(*row)
    writer.close()
    with store.open_input_file(str(tmp_path / "x")) as source:
        assert list(token_files.read_planes(source)) == rows


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark):
    vocabulary = byte_bpe.read_ranks(spark, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=queries.SPLIT_PATTERN, mergeable_ranks={x: i for i, x in enumerate(vocabulary)}, special_tokens={})
    rng = random.Random(6)
    rows = [*ODD_TEXTS, "<|endoftext|>", *("".join(rng.choices("aeiou thnrsl'  \n\téß你😀,.!01", k=60)) for _ in range(300))]
    ids = texts(spark, rows).select("doc_id", byte_bpe.encode("text", vocabulary, queries.SPLIT_PATTERN).alias("ids"))
    for r in ids.withColumn("decoded", byte_bpe.decode("ids", vocabulary)).collect():
        text = rows[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


# --- personal data (all names and numbers are made up)

SIMPLE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_find_what_backtracking_ones_find():
    rng = random.Random(7)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.12_%+- (3.", k=rng.randint(0, 40)))
        expected = [(m.start(), m.end(), k) for k, p in SIMPLE_PATTERNS.items() for m in re.finditer(p, text) if personal_data.is_valid(k, m[0])]
        assert sorted(personal_data.pattern_spans(text)) == sorted(expected)
    assert personal_data.pattern_spans("9" * 50_000 + " 300.1.1.1") == []


def test_tagger_gradients_match_differences():
    tagger, rng = Tagger(3), np.random.default_rng(8)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    chars, labels = rng.integers(0, 100, (7, 2)), rng.integers(0, 3, (7, 2))
    for name, gradient in tagger.gradients(chars, labels)[1].items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        sides = []
        for step in (1e-3, -2e-3):
            tagger.weights[name][at] += step
            sides.append(tagger.gradients(chars, labels)[0])
        tagger.weights[name][at] += 1e-3
        assert (sides[0] - sides[1]) / 2e-3 == pytest.approx(gradient[at], rel=1e-2, abs=1e-4)


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(9)
    made = []
    for _ in range(300):
        value = rng.choice([f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", f"{rng.choice(WORDS[:6])}.{rng.randint(10, 99)}@mail.example.com", f"10.{rng.randint(0, 255)}.3.{rng.randint(0, 255)}", f"{rng.randint(1, 99)} percent"])
        made.append(f"{some_text(rng, 4)} {value} {some_text(rng, 5)}")
    return personal_data.train_tagger(made)


def test_tagger_adds_phone_numbers_in_other_forms(spark, tagger):
    rng = random.Random(10)
    rows = [f"{some_text(rng, 30 + i)} ({300 + i}) 555-{4000 + i} {some_text(rng, 20)}" for i in range(40)]
    found = personal_data.all_spans(rows, tagger)
    assert sum(any(text[a:b] == regex.search(r"\([0-9]+\) [0-9-]+", text)[0] for a, b, *_ in spans) for text, spans in zip(rows, found)) >= 32


def test_masking_odd_rows(spark, tagger):
    docs = texts(spark, [*ODD_TEXTS, "write to a.b@example.com or +1 (202) 555-0100 😀 10.0.0.1"])
    found = [r[0] for r in docs.orderBy("doc_id").select(personal_data.masked("text", tagger)).collect()]
    assert found[:-1] == ODD_TEXTS and found[-1] == "write to [EMAIL] or [PHONE] 😀 [IP]"


# --- search, classifiers and language


def test_largest_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "LEAF_ENTRIES", 30)
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 400)
    rng = np.random.default_rng(11)
    points = rng.integers(-20, 20, (900, 6))
    points[100:500] = points[100]  # copies and ties
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(900, None), (901, []), (902, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = metric_tree.top_inner_products(vectors, F.col("vec_id") % 50 == 1, 20).toPandas()
    points = np.concatenate([points, [[0] * 6, [1, 2, 0, 0, 0, 0]]])
    ids = np.array([*range(900), 901, 902])
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = points @ points[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert own.vec_id.tolist() == ids[order].tolist() and own.score.tolist() == scores[order].tolist()
    assert found.query_id.nunique() == 19
    assert metric_tree.top_inner_products(vectors.where("false"), F.lit(True)).count() == 0


def test_clustered_vectors_are_found_without_opening_every_node(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (12, 8))
    points = (centres[rng.integers(0, 12, 3000)] + rng.integers(-9, 9, (3000, 8))).astype(float)
    extended = np.column_stack([points, np.sqrt((points**2).sum(1).max() - (points**2).sum(1))])
    ids, asked = np.arange(3000), np.column_stack([points[:40], np.zeros(40)])
    multiplied = []
    take = metric_tree.Search.take
    monkeypatch.setattr(metric_tree, "LEAF_ENTRIES", 50)
    monkeypatch.setattr(metric_tree.Search, "take", lambda self, *args: (multiplied.append(args[2].size), take(self, *args)))
    root = metric_tree.build(ids, extended, extended.mean(0), rng)
    found = metric_tree.Search(root, ids[:40], asked, np.full(40, -np.inf), 5)
    products = asked @ extended.T
    products[ids[:40], ids[:40]] = -np.inf
    assert found.ids.reshape(40, 5).tolist() == [np.lexsort((ids, -row))[:5].tolist() for row in products]
    assert sum(multiplied) < 0.5 * products.size

    rows = [(int(i), x.astype(int).tolist()) for i, x in zip(ids, points)] + [(None, [9999] * 8), (5000, [9999, None])]
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 300)
    everywhere = metric_tree.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") < 40, 5)
    assert [r.vec_id for r in everywhere.orderBy("query_id", "rank").collect()] == found.ids.tolist()


def test_repeated_rows_take_part_in_a_search_once(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(40)], "vec_id long, vector array<long>")
    repeated = vectors.unionByName(vectors.where("vec_id in (3, 39)"))
    found = metric_tree.top_inner_products(repeated, F.col("vec_id") == 3).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(3, i + 1, 39 - i) for i in range(20)]


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality in (0, 1)")
    found = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found.quality).mean() > 0.97 and (found.predicted[found.quality == 0] == 0).mean() > 0.9


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_words_repeated_across_blocks_count(monkeypatch, block):
    monkeypatch.setattr(quality, "BLOCK_BYTES", block)
    text = "so so  it it it\tgoes \n goes on and on and and é é "
    words = text.split()
    assert quality.repeated_words(text.encode()) == sum(a == b for a, b in zip(words, words[1:])) == 6
    assert quality.repeated_words(b"") == quality.repeated_words(b"  ") == 0


def test_quality_without_labels_and_on_odd_rows(spark):
    docs = texts(spark, ODD_TEXTS)
    model = quality.fit_quality(docs.select("text", F.lit(None).cast("int").alias("quality")))
    assert {r[0] for r in docs.select(quality.quality_score("text", model)).collect()} == {0.5}


def test_words_that_normalising_splits_get_the_tokenizers_ids():
    """A split last letter leaves a mark, which stays with the punctuation after it."""
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json") as f:
        words = token_files.WordIds(f.read())
    normal = words.tokenizer.normalizer.normalize_str
    split = [c for c in map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x30000))) if c.isalpha() and not normal(c).isalpha()]
    texts = [f"{before}{c}{mark}{after}" for c in split[::7] for mark in ".,!)'" for before, after in (("", ""), ("a", "b"))]
    texts += [f"{c}{mark}" for c in "\u095f\ufb3b" for mark in token_files.PUNCTUATION]
    wrong = [t for t in texts if words.encode(t) != words.whole(t)]
    assert len(split) > 50 and not wrong, wrong[:5]


def test_token_files_keep_null_ids(spark, workdir):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json") as f:
        definition = f.read()
    docs = spark.createDataFrame([(None, "one"), (None, None), (-5, "two words"), (3, "")], "doc_id long, text string")
    found = token_files.read_token_files(token_files.write_token_files(docs, f"file://{workdir}/ids", definition, 2)).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in found) == [(False, 0), (False, 0), (True, -5), (True, 3)]
    assert sorted(r.start for r in found)[0] == 0 and max((r.start, r.doc_id) for r in found)[1] == 3


def test_domain_scores_tell_target_texts_apart(spark):
    rng = random.Random(12)
    rows = [some_text(rng, 40) if i % 2 else "".join(rng.choices("qxzjk ", k=200)) for i in range(60)] + ODD_TEXTS
    docs = texts(spark, rows)
    scores = domain_scores.cross_entropy_difference(docs, F.expr("doc_id < 30 and doc_id % 2 = 1"))
    found = [r.difference for r in scores.orderBy("doc_id").collect()]
    assert len(found) == len(rows) and max(found[31:60:2]) < min(found[30:60:2]) and found[60] == found[61] == 0


def test_domain_scores_tell_words_of_any_script_apart(spark):
    """Both subjects use the same letters, or characters that differ only in their higher bits."""
    rng = random.Random(13)
    for one, other in ((["1234", "5678"], ["4321", "8765"]), (["河水", "山石"], ["\u6cf3\u6c74", "\u5cf1\u77f3"])):
        rows = [" ".join(rng.choices(other if i % 2 else one, k=30)) for i in range(40)]
        found = domain_scores.cross_entropy_difference(texts(spark, rows), F.expr("doc_id < 20 and doc_id % 2 = 0")).orderBy("doc_id").collect()
        assert max(r.difference for r in found[20::2]) + 0.5 < min(r.difference for r in found[21::2])


def plain_domain_scores(rows, targets):
    """Word-pair models from their definition, each target text scored by the others."""
    docs = [["", *words, ""] if (words := domain_scores.WORD.findall((text or "").lower())) else [] for text in rows]

    def counted(some):
        return Counter(w for d in some for w in d[1:]), Counter(p for d in some for p in zip(d, d[1:]))

    words, pairs = counted(docs)
    for i, doc in enumerate(docs):
        near, near_pairs = counted([d for j, d in enumerate(docs) if j in targets and j != i])
        sums = [0.0, 0.0]
        for a, b in zip(doc, doc[1:]):
            plain = words[b] / words.total()
            mixed = 0.1 * plain + 0.9 * near[b] / near.total()
            sums[0] -= np.log((near_pairs[a, b] + 5 * mixed) / (near[a] + 5))
            sums[1] -= np.log((pairs[a, b] + 5 * plain) / (words[a] + 5))
        yield [s / max(len(doc) - 1, 1) for s in sums]


def test_domain_scores_equal_their_definition_in_any_chunks(spark, monkeypatch):
    monkeypatch.setattr(domain_scores, "CHUNK_WORDS", 50)
    monkeypatch.setattr(domain_scores, "RANGE_BYTES", 500)
    rng = random.Random(14)
    rows = [some_text(rng, rng.randint(1, 40)) for _ in range(60)] + ODD_TEXTS[:6]
    found = domain_scores.cross_entropy_difference(texts(spark, rows), F.expr("doc_id % 3 = 0")).orderBy("doc_id").collect()
    expected = list(plain_domain_scores(rows, set(range(0, len(rows), 3))))
    assert np.allclose([(r.target_loss, r.background_loss) for r in found], expected)


def test_a_long_page_keeps_its_language_on_a_host_of_a_similar_one(spark):
    """Two made-up languages that differ in how common two letters are, so it takes many characters to tell."""
    rng = random.Random(15)
    shares = {"aa": (6, 4, 4, 4, 4, 4), "bb": (4, 6, 4, 4, 4, 4)}
    written = lambda lang, n: "".join(rng.choices("abcde ", shares[lang], k=n))
    docs = spark.createDataFrame([(written(lang, 20_000), lang) for lang in shares for _ in range(3)], "text string, lang string")
    rows = [(i, "https://one.example.com/", written("aa", 3000)) for i in range(60)] + [(60, "https://one.example.com/", written("bb", 3000))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.language for r in page_language.page_languages(pages, *page_language.fit_languages(docs)).collect()}
    assert found == {i: "aa" for i in range(60)} | {60: "bb"}


def test_page_language_uses_markup_and_host_where_text_is_short(spark):
    english, german = "the house and the river were there with them ", "der Fluss und das Haus waren nicht weit von ihnen "
    docs = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), ("x", None)], "text string, lang string")
    page = '<html lang="{}"><script>the the the</script><body>{}</body></html>'
    rows = [(i, f"https://a.example.de/{i}", page.format("de", german)) for i in range(20)]
    rows += [(20 + i, f"https://b.example.com/{i}", page.format("en", english)) for i in range(20)]
    rows += [(40, "https://a.example.de/x", page.format("de", "42")), (41, None, None), (42, "no address", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    models = page_language.fit_languages(docs)
    found = {r.page_id: r for r in page_language.page_languages(pages, *models).collect()}
    assert len(found) == 43 and [found[i].language for i in (0, 20, 40)] == ["de", "en", "de"]
    assert page_language.page_languages(pages, [], models[1]).where("language is null").count() == 43


# --- quotations (made-up messages)


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 1, "Shall we meet?\n\nBring the  maps."), (1, 2, "Another matter."), (1, 3, "> bring the maps.\nI will."),
        (1, 4, "> > Shall we meet?\n> I will.\nGood."), (1, 5, "> never written\nWhat?"), (1, 6, None), (2, 1, "> Shall we meet?\nNot here."),
    ]
    found = quotations.reply_order(spark.createDataFrame([(*r[:2], "user", r[2]) for r in rows], "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.turn, r.reply_to, r.depth) for r in found] == [
        (1, 1, None, 0), (1, 3, 1, 1), (1, 4, 3, 2), (1, 2, None, 0), (1, 5, None, 0), (1, 6, None, 0), (2, 1, None, 0)
    ]
    assert [r.text for r in found][1:3] == ["I will.", "Good."]


def test_repeated_passage_belongs_to_its_latest_writer(spark):
    rows = [(1, "Agreed."), (2, "Another matter."), (5, "> Another matter.\nAgreed."), (6, "> Agreed.\nGood."), (7, "Agreed."), (8, "> agreed.\nAgreed.")]
    found = quotations.reply_order(spark.createDataFrame([(1, i, "user", t) for i, t in rows], "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: (r.reply_to, r.thread, r.depth) for r in found} == {
        1: (None, 1, 0), 2: (None, 2, 0), 5: (2, 2, 1), 6: (5, 2, 2), 7: (None, 7, 0), 8: (7, 7, 1)
    }


def test_long_reply_chain(spark):
    rows = [(1, i, "user", f"> message {i - 1}\nmessage {i}") for i in range(70)]
    found = quotations.reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.depth, r.thread) for r in found] == [(i, i, 0) for i in range(70)]
