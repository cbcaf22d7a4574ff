"""Each operator against a plain Python version, on small rows with odd cases. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewx.llm import byte_bpe, hamming_search, personal_data, quality, revisits, shingle_join, source_mix, toxicity
from ridewx.llm.extendible_shards import assign_shards
from ridewx.llm.shingle_join import similar_texts
from ridewx.llm.vector_near_dups import near_duplicates

DOCS = "doc_id long, text string, lang string, source string, token_ids string, size string"


def documents(spark, texts, sources=("a", "b", None)):
    """Documents with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], "x", "y") for i, t in enumerate(texts)], DOCS)


def test_tokens_equal_the_public_library_and_decode_back(spark):
    tiktoken = pytest.importorskip("tiktoken")
    rng = random.Random(1)
    signs = "aB1é '\n\t\r\x1c\x85 　 日😀s't.,-\x00²"
    texts = [None, "", "It's  here\n\n now", "x" * 3000] + ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(300)]
    ranks_file = byte_bpe.read_ranks()
    ranks = byte_bpe._codec(ranks_file).ranks
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_and_decode(documents(spark, texts), ranks_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == coder.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_long_words_equal_the_public_library():
    tiktoken = pytest.importorskip("tiktoken")
    rng = random.Random(7)
    codec = byte_bpe._codec(byte_bpe.read_ranks())
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = ["".join(rng.choices("etaoinshrdlucmfwyp", k=200_000)), "x" * 100_001, "abc" * 5_000, "哈" * 3_001,
             "".join(rng.choices("的一是不了人我在有他这中大来上国", k=20_000)), "".join(rng.choices("acgt", k=50_000))]
    texts += ["".join(rng.choices("abehinst", k=rng.randint(90, 300))) for _ in range(300)]
    assert codec.encode(byte_bpe.pa.array(texts)).to_pylist() == coder.encode_ordinary_batch(texts)


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(-2**63, 2**63, 400)
    codes[50:60] = codes[0]  # ties
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(999, None)], "id long, code long")
    found = hamming_search.nearest_codes(table, table.filter("id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 400, 50):
        distances = np.bitwise_count((codes ^ codes[q]).view(np.uint64)).astype(int)
        expected += [(q, r + 1, int(i), int(distances[i])) for r, i in enumerate(
            [i for i in np.lexsort((np.arange(400), distances)) if i != q][:5])]
    assert [tuple(r) for r in found] == expected
    assert hamming_search.nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_sign_codes_follow_all_components(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=300)
    late = base.copy()
    late[150:] = rng.normal(size=150)  # differs only after the first half
    rows = [(1, base), (2, 3 * base), (3, base + 0.01 * rng.normal(size=300)), (4, late), (5, base[:5]), (6, -base)]
    odd = [(7, None), (8, []), (9, [None, float("nan"), 1.0])]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows] + odd, "vec_id long, embedding array<double>")
    codes = {r.id: r.code for r in hamming_search.sign_codes(table).collect()}

    def distance(a, b):
        return ((codes[a] ^ codes[b]) & (2**64 - 1)).bit_count()

    assert distance(1, 2) == 0 and distance(1, 3) <= 3 and 10 < distance(1, 4) < 35 and distance(1, 6) == 64
    assert codes[7] is codes[8] is None and codes[5] is not None and codes[9] is not None


def test_mix_reaches_targets_and_repeats_nothing_too_often(spark):
    docs = documents(spark, [None, ""] + ["word " * (1 + i % 40) for i in range(600)])
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == 602 and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(tuple(r.members), [r.target, 0])[1] += r.taken
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, source_mix.mix_sources(docs).collect()), key=str)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_capped_targets_are_shared_again():
    targets = source_mix.shared_targets({"b": 1000, "a": 10, None: 100})
    assert targets["a"] == 30 and targets[None] == pytest.approx(1080 / 3) or targets[None] == 300
    assert sum(targets.values()) == pytest.approx(1110)


def test_overlapping_sources_are_served_by_the_flow():
    flow = source_mix.cheapest_flow({("a",): 10, ("a", "b"): 10}, {"a": 10.0, "b": 10.0})
    assert flow == {(("a",), "a"): 10, (("a", "b"), "b"): 10}


def test_shards_fit_their_limit(spark):
    docs = documents(spark, [None] + ["x" * (1 + i % 90) for i in range(2000)])
    rows = assign_shards(docs, max_bytes=700).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    assert len(rows) == 2001
    for shard, members in shards.items():
        assert sum(r.bytes for r in members) == members[0].shard_bytes <= 700
        assert not any(other != shard and other.startswith(shard) for other in shards)
    assert assign_shards(docs.limit(0)).count() == 0


def test_vectors_link_by_exact_cosine(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = [(i, [float(x) for x in base[i % 40] + rng.normal(size=16) * 0.05 * (i // 40)], i % 2) for i in range(120)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, rows[0][1], None), (204, rows[0][1], 0)]
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[1] and r[2] is not None and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for r, u in zip(good, unit):
        others = sum(1 for s, v in zip(good, unit) if s[0] != r[0] and s[2] == r[2] and u @ v >= 0.93)
        assert found[r[0]].n_links == others
    assert all(found[i].n_links == 0 and found[i].kept for i in (200, 201, 202, 203)) and len(found) == len(rows)


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "  ", "one two", "One  two", "three"]
    for _ in range(30):
        base = rng.choices(words, k=120)
        for copy in range(4):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(120)] = "changed"
            texts.append(" ".join(changed))
    found = {r.doc_id: r for r in similar_texts(documents(spark, texts)).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    for i, a in enumerate(sets):
        links = [j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
        assert found[i].n_links == len(links)
        assert all(found[i].class_id == found[j].class_id for j in links)
    assert len(found) == len(texts)
    assert similar_texts(documents(spark, texts).limit(0)).count() == 0


def test_texts_of_one_template_are_not_checked_in_full(spark, monkeypatch):
    """Texts that share half of their shingles form no group, and near copies among them are still found."""
    rng = random.Random(8)
    template = [f"t{i}" for i in range(140)]
    texts = [template + [f"b{rng.randrange(10**6)}" for _ in range(56)] for _ in range(1_500)]
    for i in range(40):
        texts.append(texts[i * 30][:-3] + ["other", "last", "words"])
    checked = []
    exact = shingle_join.exact_links
    monkeypatch.setattr(shingle_join, "exact_links", lambda items, *more: checked.append(items.count()) or exact(items, *more))
    found = {r.doc_id: r for r in similar_texts(documents(spark, [" ".join(t) for t in texts])).collect()}
    assert checked[0] <= 84
    assert {i for i, r in found.items() if r.n_links} == {*range(0, 1_200, 30), *range(1_500, 1_540)}
    assert all(found[1_500 + i].class_id == 30 * i for i in range(40))


def test_base_spans_equal_plain_patterns_and_proposals_are_learnt(spark):
    base = ["mail a.b@c.de.fr or 1.2.3.4 and 300.1.1.1", "é +1 (523) 555-1055, card 4111 1111 1111 1111!", None, "", "4111111111111112",
            "x@y.z_q@r.st 1.2.3.4.5.6.7.8"]
    loose = [f"please call (415) 555-{1000 + i} today" for i in range(40)] + [f"order 123 456-{1000 + i} shipped" for i in range(10)]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, base + loose)).collect()}
    spans = [[(s.kind, s.start, s.end) for s in rows[i].base_spans] for i in range(6)]
    assert spans == [[("email", 5, 16), ("ip", 20, 27)], [("phone", 2, 19), ("card", 26, 45)], [], [], [],
                     [("email", 0, 5), ("email", 5, 12), ("ip", 13, 20), ("ip", 21, 28)]]
    assert all([s.kind for s in rows[6 + i].spans] == ["phone"] for i in range(40))
    text = spark.createDataFrame([(1, "a 1.2.3.4 b x@y.zz")], "doc_id long, text string")
    found = personal_data.find_personal_data(text)
    assert found.select(personal_data.redacted(F.col("text"), F.col("spans"))).first()[0] == "a <IP> b <EMAIL>"


def test_disguised_personal_data_is_found(spark):
    """Labelled by hand; all names and numbers are made up for the test."""
    card = "4111{0}1111{0}1111{0}1111"
    forms = {"email": ["write to {n}.lee (at) mail.example.com", "email {n}[at]example[dot]org today", "contact {n} at example dot net",
                       "mail: {n} @ example.de"],
             "phone": ["call (415) 555-{d}", "phone 415-555-{d} now", "tel 020 7946 {d}", "mobile 0170/555{d}"],
             "ip": ["host 10[.]1[.]2[.]{s}", "server 192(.)168(.)7(.){s} is down"],
             "card": ["card " + card.format("."), "visa " + card.format("/") + " expires"]}
    clean = ["order 123 456 {d} shipped", "we met at noon and saw a dot there {n}", "version 2.10.{s} of part 0{s}-77", "score 10 20 30 {s}",
             "item 9999.8888.7777.{d} in stock", "look at polka dot dresses {n}"]
    rows = [(kind, f) for kind, all_forms in forms.items() for f in all_forms] + [(None, f) for f in clean]
    rows = [(kind, f.format(n=f"ann{'abcdefghij'[i]}", d=1234 + i, s=10 + i)) for i in range(10) for kind, f in rows]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, [t for _, t in rows])).collect()}
    hits = [[s.kind for s in found[i].spans] == [kind] for i, (kind, _) in enumerate(rows) if kind]
    false = [rows[i][1] for i, r in found.items() if rows[i][0] is None and r.spans]
    missed = {rows[i][1] for i, r in found.items() if rows[i][0] and [s.kind for s in r.spans] != [rows[i][0]]}
    assert sum(hits) >= 0.9 * len(hits), missed
    assert len(false) <= 0.05 * 60, false
    assert all(set(r.base_spans) <= set(r.spans) for r in found.values())


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.a.org/x?utm_source=q", 10, 200, "d1", {"etag": "e1", "content-type": "text/html", "date": "1"}),
            (2, "https://a.org/x#top", 20, 304, None, {"etag": "e1", "date": "2", "content-type": "ignored"}),
            (3, "https://A.org/x/", 30, 200, "d2", {"etag": "e2"}), (4, "a.org/x", 40, 304, None, {"etag": "e1"}),
            (5, "a.org/new", 5, 304, "d", None), (6, None, 50, 304, "d", None), (7, "a.org/x", 41, 304, "d2", None)]
    table = spark.createDataFrame(rows, "record_id long, url string, at long, status int, digest string, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("at", F.timestamp_seconds("at"))).collect()}
    assert {i: (r.original_id, r.outcome) for i, r in found.items()} == {
        2: (1, "resolved"), 4: (None, "changed"), 5: (None, "missing"), 6: (None, "missing"), 7: (3, "resolved")}
    assert found[2].headers == {"etag": "e1", "date": "2", "content-type": "text/html"}


def test_revisits_at_the_time_of_their_response_are_resolved(spark):
    """However the records fall into partitions."""
    rows = [(i, "a.org", 304, "d", None) for i in range(400)] + [(1000, "a.org", 200, "d", None)]
    table = spark.createDataFrame(rows, "record_id long, url string, status int, digest string, headers map<string,string>")
    table = table.withColumn("at", F.timestamp_seconds(F.lit(10))).repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 5):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = revisits.resolve_revisits(table).groupBy("outcome", "original_id").count().collect()
            assert [tuple(r) for r in found] == [("resolved", 1000, 400)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_classifiers_separate_held_out_texts(spark):
    rng = random.Random(5)
    syllables = ["ta", "ri", "no", "ke", "lu", "mo", "sa"]
    texts, labels = [None, ""], []
    for i in range(2, 900):
        words = ["".join(rng.choices(syllables, k=3)) for _ in range(60)]
        toxic, bad = int(i % 5 == 0), int(i % 4 == 0)
        if toxic:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["insultone", "insulttwo"])
        texts.append(("###  " if bad else " ").join(words))
        labels.append((i, 1 - bad, toxic))
    docs = documents(spark, texts)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learnt = known.filter("doc_id % 3 <> 1")
    truth = {i: (q, t) for i, q, t in labels if i % 3 == 1}
    toxic = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, learnt).collect()}
    good = {r.doc_id: r.quality for r in quality.quality_scores(docs, learnt).collect()}
    assert len(toxic) == len(good) == 900 and good[0] == good[1] == 0.0
    assert sum((toxic[i] >= 0.7) == bool(t) for i, (_, t) in truth.items()) >= 0.95 * len(truth)
    assert sum((good[i] >= 0.5) == bool(q) for i, (q, _) in truth.items()) >= 0.95 * len(truth)
    assert all(r.score == 0 for r in toxicity.toxicity_scores(docs, known.limit(0)).collect())
    assert quality.quality_scores(docs.limit(0), known).count() == 0


def test_capitals_are_counted_over_the_whole_text():
    assert quality.metadata_view("Ab", None, None)[7] == 5
    assert quality.metadata_view("aBCÉЖ" + "x" * 5 + "😀" * 10, None, None)[7] == 2


def test_rare_toxic_words_are_learnt_from_all_documents(spark):
    # Made-up texts: each insult occurs in three of 999 toxic texts, and all other words in both kinds.
    texts = [f"plain words {i % 7}" + f" {i // 45:03d}insult" * (i % 15 == 0) for i in range(14_985)]
    known = spark.createDataFrame([(i, int(i % 15 == 0)) for i in range(0, 14_985, 5)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, texts), known).select("doc_id", "score").collect()}
    assert min(scores[i] for i in range(0, 14_985, 15)) > 0.7 > 0.3 > max(scores[i] for i in range(5, 14_985, 15))


def test_tasks_sum_the_outputs_of_all_documents(spark):
    docs = documents(spark, ["one two", "two one", "two", None, "three"] * 20).repartition(3)
    code = np.full(1 << toxicity.FEATURE_BITS, -1, np.int32)
    one, two = (toxicity.word_features([w], toxicity.FEATURE_BITS)[1][0] for w in ("one", "two"))
    code[[one, two]] = 0, 1
    outputs = 1 / (1 + np.exp(-np.array([-0.25, -0.25, -0.75, 0.25, 0.25])))
    slopes = outputs * (1 - outputs)
    expected = 20 * np.array([outputs.sum(), slopes[:2].sum(), slopes[:3].sum(), slopes.sum()])
    assert np.allclose(toxicity._outputs_of_all(docs, code)(np.array([0.5, -1.0, 0.25])), expected)


def test_the_surest_of_all_documents_are_proposed(spark):
    texts = ["some plain words"] * 6_000
    for i in (17, 2_500, 5_999):
        texts[i] = "!" * (i % 10 + 1)
    models = [np.zeros(quality.PATTERNS + 1), np.zeros(25)]
    models[1][6] = 1.0  # exclamation marks
    found = quality.most_sure(documents(spark, texts).repartition(3), models, (5, 2), [np.array([], int), np.array([17])])
    assert [t[1] for t in found[1, 1]] == [5_999, 2_500] and not found[1, 0] and not found[0, 1]
