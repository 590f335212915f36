"""Corpus operators against brute force, round trips and held-out texts.

All texts, links and credentials here are made up for the tests.
"""

import json
import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barline.llm import (fingerprints, language, lattice, mixing, near_duplicates, packing, quality,
                         secrets, token_files, tokens, url_rules)
from barline.llm.components import components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, id string, size string"


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, nulls, blanks, one word, a long text, and clashing columns."""
    base = sentence(1, 200).split()
    near = base.copy()
    near[50] = "changed"
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", " \n\t ", "word",
             "word", sentence(2, 30_000), "Ünïcode ßtraße 日本語 " * 12, sentence(3, 40) + "\n" * 3,
             "a  b   c\n \n d  <|endoftext|> 'tis"]
    rows = [(i, t, ["en", None][i % 2], [None, "x", "y"][i % 3], "clash", "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_near_duplicates_agree_with_brute_force(spark, docs, none):
    rng, texts = np.random.default_rng(5), []
    for g in range(12):
        base = sentence(g, 60).split()
        for _ in range(8):
            copy = base.copy()
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                copy[at] = "x%d" % rng.integers(100)
            texts.append(" ".join(copy))
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    for percent in (85, 80):
        group = list(range(len(sets)))
        for i in range(len(sets)):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    a, b = sorted((group[i], group[j]))
                    group = [a if x == b else x for x in group]
        got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(data, percent).collect()}
        assert [got[i]["component_id"] for i in range(len(sets))] == group
        assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    odd = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert odd == {**{i: i for i in range(12)}, 1: 0, 2: 0, 7: 6}
    assert near_duplicates.near_duplicates(none).count() == 0
    assert near_duplicates.drop_near_duplicates(docs.union(docs)).count() == 9


def test_language_codes_on_held_out_texts(spark, docs, none):
    words = {"aa": "bada gadu badu", "bb": "kripst strokt prist", "cc": "ölü üşö çöl"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(w.split(), 12)), lang)
            for i, (lang, w) in enumerate(list(words.items()) * 10)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(data.where("doc_id < 15"))
    got = language.identify_languages(data.where("doc_id >= 15"), model)
    assert got.where("lang_pred != lang or lang_score < 0.9").count() == 0
    odd = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["lang_score"] == 0 for i in (3, 4, 5))
    assert odd[0]["id"] == "clash" and len(odd) == 12
    empty = language.learn_languages(none)
    assert language.identify_languages(docs, empty).where("lang_pred != 'und'").count() == 0
    assert len(np.unique(language.codewords(40), axis=0)) == 40


def test_mix_meets_targets_and_repeats_itself(spark, docs, none):
    rows = [(i, sentence(i, 5 + i % 50), "abc"[min(i % 7, 2)]) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = "aggregate(draws, 0L, (t, x) -> t + x.words)"
    got = mixing.mix_sources(data).withColumn("taken", F.expr(taken)).toPandas()
    again = mixing.mix_sources(data.repartition(7)).withColumn("taken", F.expr(taken)).toPandas()
    assert dict(zip(got["doc_id"], got["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    by = got.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by["taken"] - by["target"]) <= 1).all() and (got["taken"] <= 2 * got["size"]).all()
    assert (by["target"] <= 2 * by["source_size"]).all()
    assert abs(by["target"].sum() - 1.5 * got["size"].sum()) < 1e-6
    odd = mixing.mix_sources(docs)
    assert odd.count() == 12 and odd.where("size = 0 and size(draws) > 0").count() == 0
    assert mixing.mix_sources(none).count() == 0


def test_shard_quotas_use_every_block_once():
    counts = np.array([17, 0, 5, 40])
    parts = [mixing.shard_quota(counts, 7, k, seed=3) for k in range(7)]
    assert (sum(n for _, n in parts) == counts).all()
    assert {int(n.sum()) for _, n in parts} <= {8, 9}
    for s in range(4):
        used = [b for first, n in parts for b in range(first[s], first[s] + n[s])]
        assert sorted(used) == list(range(counts[s]))


def test_encoder_and_packing(spark, docs, none):
    spec = open(BYTE_BPE, encoding="utf-8").read()
    encoder = tokens.TextEncoder(spec)
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    whole = [np.array(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()
             for t in texts]
    assert encoder.encode(texts) == whole
    pieces = packing.pack_documents(docs, BYTE_BPE, capacity=256).toPandas()
    for i, ids in enumerate(whole):
        ids += np.array([1], "<u4").tobytes()
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        assert own["length"].sum() == len(ids) // 4 == own["doc_tokens"].iloc[0]
        assert list(own["ids_crc32"]) == [zlib.crc32(ids[4 * s:4 * (s + n)])
                                          for s, n in zip(own["start"], own["length"])]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == list(np.cumsum(own["length"]) - own["length"])
        assert own["length"].sum() <= 256
    assert packing.pack_documents(none, BYTE_BPE).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(2).integers(1, 100, 300)
    bins, room = np.zeros(300, int), [100] * 300
    for i in np.argsort(-sizes, kind="stable"):
        bins[i] = next(b for b in range(300) if room[b] >= sizes[i])
        room[bins[i]] -= sizes[i]
    assert (packing.first_fit_decreasing(sizes, 100)[0] == bins).all()


def test_token_files_round_trip(spark, docs, none, tmp_path):
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 5], np.uint32)
    assert (token_files.unpack_ranks(*token_files.pack_ranks(ranks), len(ranks)) == ranks).all()
    token_files.write_token_files(docs, f"file://{tmp_path}/a", BYTE_BPE)
    got = token_files.read_token_files(spark, f"file://{tmp_path}/a").toPandas().sort_values("doc_id")
    encoder = tokens.TextEncoder(open(BYTE_BPE, encoding="utf-8").read())
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    end = np.array([2], "<u4").tobytes()
    assert [bytes(x) for x in got["ids"]] == [x + end for x in encoder.encode(texts)]
    assert list(got["start"]) == list(np.cumsum(got["n_tokens"]) - got["n_tokens"])
    token_files.write_token_files(none, f"file://{tmp_path}/b", BYTE_BPE)
    assert token_files.read_token_files(spark, f"file://{tmp_path}/b").count() == 0


def test_prefix_hashes_and_fingerprints(spark, docs):
    a, b = sentence(1, 300), sentence(2, 7) + sentence(1, 300)[100:900] + "tail"
    x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    at = b.index(a[100:900])
    assert x.common_extension(100, y, at) == len(os.path.commonprefix([a[100:], b[at:]]))
    assert x.equal(150, y, at + 50, 300) and not x.equal(150, y, at + 51, 300)
    assert fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b)) > 0.3
    assert fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b[:20])) == 0
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.add_fingerprint(docs).collect()}
    assert got[0] == got[2] != got[1] and got[3] == got[4] and got[6] == got[7]


def test_quality_ledger(spark, docs, none):
    clean = "The quick brown fox jumps over the lazy dog while seven wise owls watch from old trees. " * 1
    rows = [(1, clean + "Nobody minds them at all today."), (2, "a b c d e f g h " * 5), (3, None),
            (4, " ".join("w%d ###" % i for i in range(30))), (5, "x\ny\nx\n\n\nx z")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = quality.rule_ledger(data)
    got = {r["doc_id"]: r for r in ledger.withColumn("kept", quality.passes(2)).collect()}
    assert [got[i]["kept"] for i in range(1, 6)] == [True, False, False, False, False]
    assert got[2]["n_repeat_words"] == 40 and got[5]["n_dup_lines"] == 1 and got[4]["n_symbols"] == 90
    effect = {r["rule"]: (r["failed"], r["only_this"]) for r in quality.ablation(ledger, 2).collect()}
    assert effect["few_words"] == (2, 2) and effect["symbols"][0] == 1
    assert quality.rule_ledger(docs).count() == 12 and quality.rule_ledger(none).count() == 0


def test_url_rules(spark):
    urls = (["http://a.shop.test/ads/%d" % i for i in range(30)]
            + ["http://b.shop.test/news/%d" % i for i in range(30)]
            + ["http://c.other.test/ads/1", "http://c.other.test/x", None, "nothing", "HTTP://UP.SHOP.test?q",
               "http://a.shop.test/ads/3"])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "shop.test/ads/"), ("allow", "shop.test/"), ("block", "a.shop.test/ads/7")]
    got = {r["page_id"]: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert (got[7]["rule"], got[8]["rule"]) == ("a.shop.test/ads/7", "shop.test/ads/")
    assert got[60]["rule"] is None and got[60]["verdict"] == "block" and got[61]["verdict"] == "allow"
    assert got[62]["host"] == got[63]["path"] == "" and got[64]["host"] == "up.shop.test"
    assert len(got) == len(urls)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_unlisted_paths_of_a_partly_blocked_domain_stay_allowed(spark):
    urls = [f"http://shop.test/{p}/{i}" for p in ("ads", "news", "help") for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_rules.judge_urls(pages, [("block", "shop.test/ads/")]).collect()
    assert {r["page_id"] for r in judged if r["verdict"] == "block"} == set(range(30))


def test_secrets_are_found_and_redacted(spark, docs, none):
    rng = np.random.default_rng(4)
    keys = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(40)]
    texts = [f'{sentence(i, 9)} api_key = "{k}" and so on' for i, k in enumerate(keys)]
    texts += [f"write to {sentence(i, 1)}@mail{i}.example.com or see file{i}.version2.txt" for i in range(40)]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(data).where("is_secret").toPandas()
    assert sorted(found["doc_id"]) == list(range(40)) and set(found["value"]) == set(keys)
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(data).collect()}
    assert not any(k in clean[i] for i, k in enumerate(keys)) and clean[50] == texts[50]
    same = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert same == {r["doc_id"]: r["text"] for r in docs.collect()}
    assert secrets.find_secrets(none).count() == 0


def test_rare_secrets_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(secrets, "TRAINING_FINDINGS", 20)
    rng = np.random.default_rng(8)
    keys = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(3)]  # made up
    texts = [f'{sentence(i, 9)} api_key = "{k}" and so on' for i, k in enumerate(keys)]
    texts += [f"see file{i}.version2.txt for more" for i in range(2000)]
    texts += ["see file7.version2.txt for more"] * 600
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(data).where("is_secret").toPandas()
    assert sorted(found["value"]) == sorted(keys)


def test_secrets_in_assignments_without_quotes(spark):
    rng = np.random.default_rng(9)
    keys = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(30)]  # made up
    keys[1::3] = ["ghp_" + k for k in keys[1::3]]
    keys[2::3] = [k[:22] + "==" for k in keys[2::3]]
    forms = ["HOST=local\nAPI_KEY={}\nPORT=1", "GITHUB_TOKEN={}", "see https://a.example/x?page=2&token={}&n=1"]
    texts = [forms[i // 3 % 3].format(k) for i, k in enumerate(keys)]
    texts += [f"see file{i}.version2.txt for more" for i in range(30)]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(data).where("is_secret").toPandas()
    assert sorted(found["value"]) == sorted(keys)


def test_secrets_before_a_full_stop(spark):
    rng = np.random.default_rng(10)
    signs = list("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    keys = ["AKIA" + "".join(rng.choice(signs, 16)) for _ in range(20)]  # made up
    texts = [f"The key is {k}" + [".", "...", ". Keep it."][i % 3] for i, k in enumerate(keys)]
    texts += [f"see file{i}.version2.txt." for i in range(20)] + ["a1." + "b" * 7 + ".", "x1" * 90_000 + "."]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["value"] for r in secrets.propose(data).collect()} == {
        *keys, *(f"file{i}.version2.txt" for i in range(20)), "x1" * 90_000}
    found = secrets.find_secrets(data.where("doc_id < 40")).where("is_secret").toPandas()
    assert sorted(found["value"]) == sorted(keys)


def test_long_texts_and_keys_of_every_form(spark):
    """A list of 10 MB, encrypted key blocks, late digits and unquoted passwords; all made up."""
    rng = np.random.default_rng(11)
    lines = "\n".join("".join(rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefgh+/"), 64)) for _ in range(400))
    block = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
             + lines + "\n-----END RSA PRIVATE KEY-----")
    late = "a" * 5000 + "1" + "b" * 9
    texts = [f"key:\n{block}\nend", f"see {late} here", "run with password=open-the-door! now",
             "-----BEGIN PRIVATE KEY-----\n" * 3 + "no end", "password=opensesame now"]
    texts.append("\n".join(rng.bytes(20).hex() for _ in range(250_000)))
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["value"]) for r in secrets.propose(data.where("doc_id < 5")).collect()}
    assert got == {(0, block), (1, late), (2, "open-the-door!")}
    start = time.monotonic()
    assert secrets.propose(data).where("doc_id = 5").count() == 250_000
    assert time.monotonic() - start < 60
    keys = [rng.bytes(20).hex() for _ in range(3000)]
    many = spark.createDataFrame([(0, "".join(f"api_key = '{k}'\n" for k in keys), 1), (1, "see file1.version2.txt", 2), (2, None, None),
                                  (3, 'password = "open sesame" or "opensesame!" with secret="opensesame!" twice', 3)],
                                 "doc_id long, text string, n_chars int")
    labelled = spark.createDataFrame([(k, "api_key = '", 1.0) for k in keys[:50]] + [("opensesame!", 'secret="', 1.0)] * 5
                                     + [(f"file{i}.version2.txt", "see ", 0.0) for i in range(50)], "value string, before string, label double")
    clean = {r["doc_id"]: r for r in secrets.redact_secrets(many, labelled=labelled).collect()}
    assert clean[0]["text"] == "api_key = '[secret]'\n" * 3000 and clean[0]["n_chars"] == 21 * 3000
    assert clean[1]["text"] == "see file1.version2.txt" and clean[2]["text"] is None
    assert clean[3]["text"] == 'password = "open sesame" or "[secret]" with secret="[secret]" twice'


def test_lattice_sums_all_segmentations(spark, docs, none):
    pieces = {"▁a": 0.3, "▁ab": 0.1, "b": 0.2, "bc": 0.05, "c": 0.1, "▁": 0.05, "a": 0.1}
    model = lattice.PieceLattice(list(pieces), np.log(list(pieces.values())), np.log(1e-6))

    def total(rest):
        return 1.0 if not rest else sum(p * total(rest[len(x):]) for x, p in pieces.items()
                                        if rest.startswith(x))

    words = ["abc", "a", "abcabc", "cab"]
    assert np.allclose(np.exp(model.log_probability(words)), [total("▁" + w) for w in words])
    for word in ("abc" * 700, "cab" * 2000 + "x" + "b" * 3000):  # in blocks, and in one piece
        whole = np.full((len(word) + 2, 1), -np.inf)
        whole[0] = 0
        model._forward(["▁" + word], whole, 1)
        assert np.isclose(model.log_probability([word])[0], whole[-1, 0])
    start = time.monotonic()
    assert np.isfinite(model.log_probability(["abcb" * 25_000])).all() and time.monotonic() - start < 20

    def uses(rest, p=1.0, found=()):
        if not rest:
            yield p, found
        for x, q in pieces.items():
            if rest.startswith(x):
                yield from uses(rest[len(x):], p * q, (*found, x))

    n = np.array([3, 1, 2, 5])
    expected = dict.fromkeys(pieces, 0.0)
    for word, copies in zip(words, n):
        ways = list(uses("▁" + word))
        for p, found in ways:
            for x in found:
                expected[x] += copies * p / sum(q for q, _ in ways)
    got, likelihood = model.expected_uses(words, n)
    assert np.allclose(got[:-1], list(expected.values())) and np.isclose(likelihood, model.log_probability(words) @ n)

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    counts = spark.createDataFrame([(w.encode(), k % 7 + 1) for k, w in enumerate(sentence(7, 300).split())], "word binary, n long")
    known = [(r["word"].decode(), r["n"]) for r in counts.collect()]
    fits = []
    for rounds in range(5):
        fitted, end = lattice.learn_lattice(counts, path, 10, rounds)
        fits.append(float(fitted.log_probability([w for w, _ in known]) @ np.array([k for _, k in known])) + 10 * end)
    assert fits == sorted(fits)
    scored = lattice.score_documents(docs.withColumn("learn", F.col("doc_id") != 1), path).toPandas()
    assert len(scored) == 12 and np.isfinite(scored[["score", "base_score"]]).all().all()
    assert (scored["score"] < 0).all()
    assert lattice.score_documents(none.withColumn("learn", F.lit(True)), path).count() == 0
    assert json.loads(scored.set_index("doc_id").loc[[3]].to_json(orient="records"))[0]["n_tokens"] == 1


def test_words_encoded_apart_give_the_tokenizers_ids():
    encoder = tokens.TextEncoder(open(BYTE_BPE, encoding="utf-8").read())
    rng = np.random.default_rng(3)
    signs = list("abZé ß, .!'\n\t0ɏɐ×÷ªİ中\xa0\xad") + ["<|endoftext|>", " don't"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(3000)]  # made up
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole]
