"""Corpus operators against brute-force versions and round trips. All texts here are made up for the tests."""

import collections
import hashlib
import os
import re
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rankloom.llm import (bpe, digest_index, host_quality, language, line_runs, packing, secret_scan, shingle_join,
                          site_style, training_order)
from rankloom.llm.components import connected_components
from rankloom.llm.tables import drop
from rankloom.llm.vocabulary import encoding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG_LINE = "This notice of more than forty characters is on many pages"
BASE = [f"word{i * 7919 % 1000}" for i in range(120)]
NEAR = [" ".join(BASE[:k] + [f"new{k}"] + BASE[k + 1:]) for k in range(5, 100, 12)]
ODD = [None, "", " ", "a  b", "\n\n a \n b\n", "Élan   it's\tI'll 12,5", "x" * 3000, "ab" * 400, "<|endoftext|> q",
       "a b c a b c a b c", LONG_LINE, f"  {LONG_LINE.upper()}\t\nother", f"{LONG_LINE}\n{LONG_LINE}", f"x\n{LONG_LINE}",
       f"y\r\n{LONG_LINE}\n", f"{LONG_LINE}", "one two three", "One two  three", *NEAR, " ".join(BASE), " ".join(BASE)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns that operators also use as names."""
    rows = [(i, t, "src", "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_codec_matches_library_and_round_trips(docs, no_docs):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    for r in bpe.encode_and_decode(docs, path).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoding(path).encode_ordinary(ODD[r["doc_id"]] or "")
        assert bytes(r["decoded"]) == (ODD[r["doc_id"]] or "").encode()
    assert bpe.encode_and_decode(no_docs, path).count() == 0


def test_repeated_lines_stay_in_the_last_document_only(docs, no_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = collections.defaultdict(set)
    for i, t in enumerate(ODD):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    got = {r["doc_id"]: r for r in line_runs.drop_repeated_lines(docs, batches=5).collect()}
    for i, t in enumerate(ODD):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (got[i]["text"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines) - len(kept))
    assert line_runs.drop_repeated_lines(no_docs).count() == 0


def test_packing_covers_every_token_once(docs, no_docs):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(ODD)}
    pieces = packing.pack(docs, vocabulary("byte_bpe_50k.json"), length=64).cache()
    got = collections.defaultdict(list)
    for r in pieces.orderBy("doc_id", "start").collect():
        assert r["start"] == len(got[r["doc_id"]])
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert got == want
    sizes = [r["n_tokens"] for r in packing.sequences(pieces).orderBy("sequence_id").collect()]
    assert set(sizes[:-1]) == {64} and sum(sizes) == sum(map(len, want.values()))
    assert packing.pack(no_docs, vocabulary("byte_bpe_50k.json")).count() == 0


def test_quality_measures(docs, no_docs):
    for r in host_quality.judge(docs).collect():
        text = ODD[r["doc_id"]] or ""
        words = WORD.findall(text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["n_repeat_words"], r["word_chars"]) == (len(words), len(inside), sum(map(len, words)))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (r["kept"] and r["base_failed"])
    assert host_quality.judge(no_docs).count() == 0


def test_near_duplicates_match_brute_force(docs, no_docs):
    sets = []
    for t in ODD:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(ODD)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (g, len(s)) for i, (g, s) in enumerate(zip(group, sets))}
    assert shingle_join.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_index_keeps_longest_copy_and_remembers(spark, docs, no_docs):
    table = f"digests_{uuid.uuid4().hex[:8]}"
    index = digest_index.DigestIndex(spark, table, 4)
    groups = collections.defaultdict(list)
    for i, t in enumerate(ODD):
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    for r in index.add(docs).collect():
        same = groups[re.sub("[\x20\x09-\x0D]", "", ODD[r["doc_id"]] or "")]
        assert (r["keep_id"], r["group_size"]) == (min(same)[1], len(same))
        assert r["kept"] == (r["keep_id"] == r["doc_id"])
    later = spark.createDataFrame([(100, "on e two three"), (101, "unseen"), (102, "un seen")], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in index.add(later).collect()} == {100: True, 101: False, 102: True} | (
        {100: False} if "onetwothree" in groups else {})
    assert index.add(no_docs).count() == 0
    assert spark.table(table).count() == len(groups) + 1
    drop(spark, table)


def test_training_order_is_a_permutation_and_reads_back(docs, tmp_dir):
    for total in (1, 2, 7, 1000):
        assert sorted(training_order.slots(np.arange(total), total, key=5)) == list(range(total))
    path = vocabulary("byte_bpe_50k.json")
    manifest = training_order.write_shards(docs, path, f"file://{tmp_dir}/shards", length=64, per_shard=5).collect()
    stored = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packing.pack(docs, path, 64)).collect()}
    rows = sorted(manifest, key=lambda r: r["slot"])
    assert [r["slot"] for r in rows] == list(range(len(stored)))
    for r, ids in zip(rows[3:], training_order.read_slots(f"file://{tmp_dir}/shards", 3, len(rows) - 3, 64, 5)):
        want = np.frombuffer(stored[r["sequence_id"]], "<u4")
        assert ids[:len(want)].tolist() == want.tolist()


def test_language_of_held_out_and_odd_texts(spark):
    words = {"en": "the and thing with that house".split(), "de": "der und schule über straße mit".split()}
    random = np.random.default_rng(3)
    rows = [(i, " ".join(random.choice(words[lang], 30)), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    data = spark.createDataFrame(rows + [(98, None, "en"), (99, "12 ?!", "de")], "doc_id long, text string, lang string")
    model = language.train(data.where("doc_id < 40"))
    got = {r["doc_id"]: r for r in language.predict(data, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert got[98]["lang_pred"] == got[99]["lang_pred"] == "und"


def test_secrets_are_found_and_redacted(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]  # made-up keys
    rows = [(i, f'set token = "{k}" then {"plainwordwithoutend" * 2} go', "a/b") for i, k in enumerate(keys)]
    data = spark.createDataFrame(rows + [(50, None, None), (51, "", "x")], "doc_id long, text string, source string")
    found = secret_scan.find_secrets(data)
    assert sorted(r["value"] for r in found.where("is_secret").collect()) == sorted(keys)
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(data, found).collect()}
    assert clean[50] is None and clean[51] == "" and all(clean[i] == t.replace(keys[i], "[SECRET]") for i, t, _ in rows)
    assert secret_scan.find_secrets(data.limit(0)).count() == 0


def test_main_text_without_furniture(spark):
    def page(i):
        return (i, f"http://site.example/{i}", f"<html><head><title>t</title></head><body><div class=top>Welcome to us</div>"
                f"<nav><a>Home</a></nav><article><h1>Head &amp; {i}</h1><p>Some <b>bold</b>\n text {i * 31}<br>end<p>Last {i}"
                f"</article><div id='comments'><p>Reader {i}</p></div><script>var x='</p>{i}'</script></body></html>")

    rows = [page(i) for i in range(40)] + [(90, None, None), (91, "http://site.example/e", "")]
    got = {r["page_id"]: r["text"] for r in site_style.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head & {i}\n\nSome bold text {i * 31} end\n\nLast {i}" for i in range(40)} | {90: "", 91: ""}


def page_texts(spark, pages):
    rows = [(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)]
    return {r["page_id"]: r["text"] for r in site_style.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_copies_of_a_page_do_not_hide_its_host(spark):
    names = ["copy"] * 70 + [f"page {i}" for i in range(30)]
    got = page_texts(spark, [f"<body><div>Welcome</div><article><p>Text of {n}</p></article></body>" for n in names])
    assert got == {i: f"Text of {n}" for i, n in enumerate(names)}


def test_wrappers_named_like_furniture_keep_their_articles(spark):
    wrappers = ["<form id='aspnetForm'><button>Go {0}</button>{1}</form>", "<div class='content-sidebar-wrap'>{1}</div>",
                "<div class='page has-sidebar'>{1}</div>", "<div class='sidebar'><article>{1}</article></div>",
                "<div class='banner'><main>{1}</main></div>",
                "<main>{1}</main><div class='comments'><article>Reader {0}</article></div>",
                "<p>Text <select><option>A{0}</select>of {0}</p><div class='site-footer'>At {0}</div>"]
    got = page_texts(spark, [f"<body>{w.format(i, f'<p>Text of {i}</p>')}</body>" for i, w in enumerate(wrappers * 5)])
    assert got == {i: f"Text of {i}" for i in range(35)}


@pytest.mark.parametrize("broadcast", [site_style.BROADCAST_CUTS, 0])
def test_furniture_in_numbered_articles_is_cut(spark, monkeypatch, broadcast):
    monkeypatch.setattr(site_style, "BROADCAST_CUTS", broadcast)
    pages = [f"<body><article id='post-{i}'><p>Text of {i}<p>End {i}</p><div>Read on</div></article></body>" for i in range(40)]
    assert page_texts(spark, [*pages, ""]) == {i: f"Text of {i}\n\nEnd {i}" for i in range(40)} | {40: ""}


def test_all_letters_of_a_text_without_spaces_count(spark):
    rows = [(i, " ".join(["abcab", "bcabc"] if i % 2 else ["xyzxy", "yzxyz"]) * 9, "ab" if i % 2 else "xy") for i in range(40)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert language.Labeller(model).label(["abc" * 14 + "xyz" * 200])[0][0] == "xy"


def test_rare_languages_are_learned(spark):
    rows = [(i, f"common words {i}", "common") for i in range(3000)] + [(5000, "seldom read", "rare")]
    sample = language.draw(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 200).collect()
    assert collections.Counter(r["lang"] for r in sample) == {"common": 100, "rare": 1}


def test_rare_secrets_are_in_the_training_sample(spark):
    rows = [(float(i == 7), *[float(max(i - 900, 0))] * len(secret_scan.FEATURES)) for i in range(1000)]
    data = spark.createDataFrame(rows, ["label", *secret_scan.FEATURES])
    sample = secret_scan.training_sample(data, 20).groupBy("label").agg({"*": "count", "weight": "sum"}).collect()
    assert {r["label"]: (r["count(1)"], round(r["sum(weight)"])) for r in sample} == {0.0: (10, 999), 1.0: (1, 1)}


def test_keys_in_prose_private_keys_and_short_passwords_are_secrets(spark):
    # all keys and passwords here are made up
    lines = [hashlib.sha512(str(i).encode()).hexdigest()[:64] for i in range(3)]
    secrets = ["AKIA" + "Q7" * 8, "ghp_" + "a1B2c3" * 6, *lines, "x9Q=", "hunter2", "tr0ub4dor&3"]
    texts = [f"Use {secrets[0]} for it", f"my token {secrets[1]} works",
             "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *lines, "x9Q=", "-----END RSA PRIVATE KEY-----"]),
             "password = 'hunter2' and password: required", 'set {"db_password":"tr0ub4dor&3"} here',
             *[f"see {'plainwordwithoutend' * 2} of author: smith99 {i}" for i in range(30)]]
    data = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = secret_scan.find_secrets(data)
    assert sorted(r["value"] for r in found.where("is_secret").collect()) == sorted(secrets)


def test_row_numbers_of_stored_documents(spark, tmp_dir):
    path = f"{tmp_dir}/docs"
    spark.range(0, 1000, 1, 7).selectExpr("CAST(null AS long) AS doc_id", "cast(id AS string) AS text", "id AS _row").write.parquet(path)
    rows = corpus_pipeline.numbered(spark, spark.read.parquet(path))
    first = {r["text"]: r[corpus_pipeline.ROW] for r in rows.collect()}
    again = {r["text"]: r[corpus_pipeline.ROW] for r in rows.repartition(3).collect()}
    assert first == again and len(set(first.values())) == 1000
    kept = corpus_pipeline.only(rows, rows.where("text < 5").select(corpus_pipeline.ROW))
    assert kept.columns == ["doc_id", "text", "_row"] and kept.count() == 5


def test_words_of_prose_about_keys_stay(spark):
    # made-up text and password
    about = ("A key file starts with -----BEGIN RSA PRIVATE KEY----- and ends with -----END RSA PRIVATE KEY-----, "
             "without exception.")
    texts = [about, "  password = 'summer1' \n is worse than summer1 in prose"]
    data = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(data, secret_scan.find_secrets(data)).collect()}
    assert clean == {0: about, 1: texts[1].replace("'summer1'", "'[SECRET]'")}


def test_the_forest_judges_keys_that_labels_miss(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(41)]  # made-up keys
    texts = [f"token = {k if i % 2 else repr(k)} and {'plainwordwithoutend' * 2} {i}" for i, k in enumerate(keys[:40])] + [f"my token {keys[40]} is here"]
    data = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = secret_scan.find_secrets(data)
    labels = {r["value"]: r["label"] for r in secret_scan.label_assignments(found).collect()}
    assert labels[keys[40]] == 0 and {r["value"] for r in found.where("is_secret").collect()} == set(keys)


def test_pages_without_an_end_of_head_and_names_of_two_kinds(spark):
    got = page_texts(spark, [f"<html><head><title>t</title><meta name=a><body><p>Text {i}</p></body>" for i in range(20)]
                     + [f"<head><title>t</title>Text {i}" for i in range(20, 25)]
                     + [f"<body><div class='post share'><p>Text {i}</p></div></body>" for i in range(25, 40)])
    assert got == {i: f"Text {i}" for i in range(40)}


def test_a_menu_beside_the_main_column_is_cut(spark):
    got = page_texts(spark, [f"<body><div class='col-3'>Home News Shop</div><div class='col-9'>Text of {i}</div></body>"
                             for i in range(40)])
    assert got == {i: f"Text of {i}" for i in range(40)}


def test_pipeline_keeps_documents_without_ids_of_their_own(spark):
    key = "ghp_" + "a1B2c3" * 6  # made up
    texts = [" ".join(f"word{i * 100 + k}" for k in range(60)) + f" {key}" for i in range(4)]
    rows = list(zip([None, None, 7, 7, 9, 8], [*texts, "copy " + texts[0][:-40], "copy " + texts[0][:-40]], ["a"] * 6))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES[:2] + corpus_pipeline.STAGES[3:4]:
        docs = stage(spark, docs, "")
    want = [(i, t.replace(key, "[SECRET]")) for i, t, _ in rows if i != 9]
    assert sorted((str(r["doc_id"]), r["text"]) for r in docs.collect()) == sorted((str(i), t) for i, t in want)
    near = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, docs.schema.names[:3]), "")
    assert sorted(str(r["doc_id"]) for r in near.collect()) == ["7", "7", "8", "None"]
