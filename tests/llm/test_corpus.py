"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from moneytrail.llm import bpe, exact_dedup, html_text, language_id, mixing, near_dup, quality, quotation, repeats, token_files, words
from moneytrail.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, n long, ids string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    r = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "ka lo mi Nu té 日本".split() for b in "ra se ti wo ß".split()]
    say = lambda n: " ".join(r.choices(vocabulary, k=n))
    shared, long = say(60), say(3000)
    near = say(80).split()
    texts = [None, "", " \n\t", "one", "one  two\nthree", "ONE", "12 34 !!", shared, shared + " " + say(30), say(25) + "\n" + shared, long, long, long + " end"]
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in range(0, 40)]
    return texts + [shared.replace(" ", "\n")] * 15 + [say(200) for _ in range(8)] + ["<|endoftext|> a  b <|endoftext|>", "x y \x1c z"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], [None, "a", "b", "é"][i % 4], "clash", 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 2)])
def test_exact_duplicates(docs, nothing, texts, primes):
    """Tiny primes make different texts share fingerprints; the comparison must separate them."""
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault("".join(split(t)), []).append(i)
    want = {}
    for bare, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(ids), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for i in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs, primes, chunk=1 << 10).collect()} == want
    assert exact_dedup.exact_duplicates(nothing).collect() == []


def test_doc_ids_with_several_texts_come_to_an_end(spark):
    rows = [(1, "a b"), (1, "c d"), (2, "a b"), (2, "c d"), (3, "ab")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    digests = [(i, hashlib.sha256(t.replace(" ", "").encode()).hexdigest()) for i, t in rows]
    assert sorted((r["doc_id"], r["text_sha256"]) for r in got) == sorted(digests)


def test_long_words_of_two_letters_have_hashes_of_their_own():
    """Two words whose polynomials agree modulo 2**64 for every base."""
    a, b = "a", "b"
    for _ in range(12):
        a, b = a + b, b + a
    hashes, at = words.word_hashes(pa.array([a, f"x {b}", f"{a} {b}"], pa.large_string()))
    assert hashes[0] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes.tolist())) == 3


def test_many_short_texts_in_one_batch(spark):
    rows = spark.range(0, 40_000, numPartitions=1).selectExpr("id as doc_id", "concat('a b c d ', id % 20000) as text")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    try:
        got = near_dup.near_duplicates(rows).where("component_id <> doc_id % 20000 or n_shingles <> 1")
        assert got.isEmpty()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_token_files_of_few_rows(spark, docs):
    """Positions hold when a task writes several files, and without any documents."""
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "3")
    try:
        path = scratch_path(spark, "tokens")
        token_files.write_token_files(docs, bpe.vocabulary_path(), path)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    rows = sorted((r["doc_id"], r["start"], r["n_tokens"]) for r in token_files.read_token_files(spark, path).collect())
    assert [start for _, start, _ in rows] == [sum(n for *_, n in rows[:i]) for i in range(len(rows))]
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs.limit(0), bpe.vocabulary_path(), path)
    assert token_files.token_checksums(token_files.read_token_files(spark, path)).collect() == []


def test_fingerprints_of_pieces_join():
    f, data = exact_dedup.Fingerprints(chunk=64), np.arange(60, dtype=np.uint8)
    assert f.join(f.of_chunk(data[:23]), f.of_chunk(data[23:]), 37) == f.of_chunk(data)


def near_duplicate_groups(texts):
    """Set size and least linked id of each text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    top = list(range(len(texts)))
    while any(top[a] != top[b] for a, b in links):
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    return {i: (len(s), top[i]) for i, s in enumerate(sets)}


def test_near_duplicates(docs, nothing, texts):
    got = {r[0]: tuple(r)[1:] for r in near_dup.near_duplicates(docs).collect()}
    assert got == near_duplicate_groups(texts)
    assert near_dup.near_duplicates(nothing).collect() == []


@pytest.mark.parametrize("pivot_rounds", [0, 2])
def test_near_duplicates_among_texts_that_share_passages(spark, monkeypatch, pivot_rounds):
    """Shared passages that fill from a third of a text to nearly all of it, on both sides of the limit."""
    monkeypatch.setattr(near_dup, "PIVOT_ROUNDS", pivot_rounds)
    r = random.Random(3)
    say = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n))
    texts = []
    for length in (18, 40, 150):
        passage = say(length)
        texts += [f"{say(r.randrange(length // 8))} {passage} {say(r.randrange(length // 8))}" for _ in range(25)]
        texts += [f"{passage} {say(r.randrange(length // 4, 2 * length))}" for _ in range(30)]
    for t in r.sample(texts, 20):
        w = t.split()
        w[r.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    got = near_dup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert {x[0]: tuple(x)[1:] for x in got.collect()} == near_duplicate_groups(texts)


def test_rows_of_band_keys_do_not_grow_with_the_number_of_buckets():
    random = np.random.default_rng(3)
    texts = [" ".join(map(str, random.integers(0, 10**6, 60))) for _ in range(3000)]  # made up for the test
    batches = [pa.RecordBatch.from_pydict({"doc_id": list(range(i, i + 100)), "text": texts[i : i + 100]}) for i in range(0, 3000, 100)]
    rows = {n: [r for b in near_dup._sketch(n)(iter(batches)) for r in b.to_pylist()] for n in (8, 800)}
    packed = {n: [len(r["packed"]) for r in found if r["packed"] is not None] for n, found in rows.items()}
    assert sum(packed[8]) == sum(packed[800])
    assert len(packed[800]) <= 2 * 800
    for found in rows.values():
        own = [r for r in found if r["doc_id"] is not None]
        assert sorted(r["doc_id"] for r in own) == list(range(3000)) and len({r["ref"] for r in own}) == 3000


def test_repeated_passages(docs, nothing, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w, covered = split(t), set()
        for k in range(len(w) - 19):
            if (window := tuple(w[k : k + 20])) in seen:
                covered |= set(range(k, k + 20))
            seen.add(window)
        want[i] = (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and repeats.remove_repeats(nothing).collect() == []


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    for r in bpe.encode_documents(docs, bpe.vocabulary_path()).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
        assert r["decoded"] == text


def test_token_files_round_trip(spark, docs, nothing, texts):
    library, path, start = Tokenizer.from_file(bpe.vocabulary_path()), scratch_path(spark, "tokens-test"), 0
    token_files.write_token_files(docs, bpe.vocabulary_path(), path)
    got = {r["doc_id"]: r for r in token_files.token_checksums(token_files.read_token_files(spark, path)).collect()}
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_mix_comes_near_its_targets(docs, nothing, texts):
    plan = mixing.mix_plan(docs).toPandas()
    assert plan["size"].tolist() and dict(zip(plan.doc_id, plan["size"])) == {i: len(split(t)) for i, t in enumerate(texts)}
    assert (plan.taken <= 3 * plan["size"]).all() and (plan.target <= 3 * plan.source_size + 1e-6).all()
    for _, source in plan.groupby("source_size"):
        # What is missing is less than any document that could still be added.
        passes = source.target.iloc[0] // max(1, source.source_size.iloc[0])
        left = source["size"][(source.taken == passes * source["size"]) & (source["size"] > 0)]
        assert 0 <= source.target.iloc[0] - source.taken.sum() < (left.min() if len(left) and passes < 3 else 1)
    again = mixing.mix_plan(docs.repartition(5)).toPandas()
    assert dict(zip(plan.doc_id, plan.taken)) == dict(zip(again.doc_id, again.taken))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.shards.map(len).sum() and mixing.mix_plan(nothing).collect() == []


def test_mix_meets_its_target_beside_a_very_long_document(spark):
    """The long document exceeds its source's target and comes first; the short ones must fill it."""
    first = spark.range(10_000, 20_000).selectExpr(f"min_by(id, pmod(xxhash64({mixing.SEED}, id), {mixing.BLOCKS}))").first()[0]
    rows = [(i, "w " * 100, "a" if i < 1200 else "b") for i in range(2000)] + [(first, "w " * 150_000, "a")]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    missing = plan.groupby("source_size").target.first() - plan.groupby("source_size").taken.sum()
    assert len(missing) == 2 and missing.between(0, 99.9).all()


def test_quality_measures_and_verdicts(docs, nothing, texts):
    for r in quality.quality(docs).collect():
        w, places = split(texts[r["doc_id"]]), {}
        for i in range(len(w) - 4):
            places.setdefault(tuple(w[i : i + 5]), []).append(i)
        repeated = {k for p in places.values() if len(p) > 1 for i in p for k in range(i, i + 5)}
        lines = [x for x in (texts[r["doc_id"]] or "").split("\n") if split(x)]
        symbols = sum(c in "#*$%&|<>" for c in texts[r["doc_id"]] or "")
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert (r["n_symbols"], r["n_dup_lines"]) == (symbols, len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r["base_failed"] and r["kept"])
    assert quality.quality(nothing).collect() == []


def test_rules_that_stand_alone_are_outvoted(spark):
    """Two rules object together to symbol-ridden texts; the one about capitals objects alone, and to nothing else amiss."""
    r = random.Random(3)
    say = lambda: [r.choice(string.ascii_lowercase) * 2 + r.choice("abcdefgh") + "".join(r.choices(string.ascii_lowercase, k=3)) for _ in range(60)]
    sentence = lambda words: ". ".join(" ".join(words[i : i + 12]) for i in range(0, 60, 12)) + "."
    made = [sentence(say()) for _ in range(400)] + [sentence([w + "%%#" for w in say()]) for _ in range(40)] + [sentence(say()).upper() for _ in range(6)]
    found = quality.quality(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).toPandas().set_index("doc_id").sort_index()
    assert not found.base_failed.any() and found.kept[:400].all() and not found.kept[400:440].any()
    assert (found.n_objections[440:] == 1).all() and found.kept[440:].all()


def test_main_text_of_pages(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class='post-{0}'><article><h1>A &amp; B</h1><p><b>One<br>two<p>Three   four</article>"
            "<div class=comments><p>nice</p></div></div><script>x='<p>no</p>'</script><footer>end</footer>")
    rows = [(1, "http://a.example/1", page.format(7)), (2, "http://a.example/2", page.format(8)), (3, None, None), (3, None, "")]
    got = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in got) == [(1, "A & B\n\nOne two\n\nThree four"), (2, "A & B\n\nOne two\n\nThree four"), (3, ""), (3, "")]


def test_pages_keep_text_beside_their_largest_container(spark):
    # Pages made up for the test.
    long = "Most of the text. " * 40
    nested = f"<body><nav>Menu</nav><article><h1>Title</h1><p>Intro</p><div class=entry-content><p>{long}</p></div></article></body>"
    listed = f"<body><article><p>Before</p><ul><li>{long}</ul><p>After</p></article></body>"
    bare = f"<body><article><div class=entry-content><p>{long}</p></div></article></body>"
    stray = bare.replace("<article>", "<div class=teaser>Elsewhere</div><article>")
    pages = [("a", nested), ("a", nested), ("b", listed), *[("c", bare)] * 3, ("c", nested), ("c", stray)]
    rows = [(i, f"http://{host}.example/{i}", page) for i, (host, page) in enumerate(pages)]
    got = {r["page_id"]: r["text"].split("\n\n") for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    body = long.strip()
    whole = ["Title", "Intro", body]
    assert got == {0: whole, 1: whole, 2: ["Before", body, "After"], 3: [body], 4: [body], 5: [body], 6: whole, 7: [body]}


PAGE = "<h1>Title</h1><p>" + "Some text, with words. " * 20 + "</p><p>More of it.</p>"


@pytest.mark.parametrize("page", [
    f'<article class="page no-sidebar">{PAGE}</article>',
    f'<article class="post has-comments">{PAGE}</article><div class="comment-list"><article>{"I think so. " * 100}</article></div>',
    f'<div class="share-price-report">{PAGE}</div><div class="share-buttons">Tell a friend</div>',
    f'<div class="relative hidden md:block">{PAGE}</div><div hidden>Secret</div>',
    f'<body><div id=page><div><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div><div class=post>{PAGE}</div></div>',
    "<article>" + PAGE.replace("<p>More", "<p title=it's data-x='a > b'>More") + "</article>",
    f'<form id=f><div class="sidebar">{PAGE}</div><div class="site-footer">Bye</div></form>',
    f'<div class=all><div class=intro><h1>Title</h1></div><div class=entry>{PAGE[14:]}</div></div><div class=ad>Buy</div>',
])
def test_one_page_alone(page):
    """Pages made up for the test, each with a name or a layout that could mislead."""
    assert html_text.extract(page, html_text.main_container(page)).split("\n\n") == ["Title", ("Some text, with words. " * 20).strip(), "More of it."]


def test_a_host_outvotes_a_page_with_long_side_text(spark):
    # Pages made up for the test: on one, an unmarked box is longer than the article.
    page = "<body><div class=story{0}><p>{1}</p></div><div class=box><p>{2}</p></div></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i, f"Story {i}. " * 30, "Box. " * (100 if i == 4 else 1)), 1, "clash") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int, container string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_pages(pages).collect()}
    assert got == {i: (f"Story {i}. " * 30).strip() for i in range(5)}
    assert html_text.extract_pages(pages.limit(0)).collect() == []


def test_language_model_learns_and_handles_odd_texts(spark, nothing):
    r = random.Random(1)
    say = lambda parts: " ".join("".join(r.choices(parts, k=3)) for _ in range(60))
    rows = [(i, say(["the", "ing", "wh"] if i % 2 else ["ção", "lho", "qu"]), "en" if i % 2 else "pt") for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(labelled.where("doc_id < 200"))
    held_out = {i: lang for i, _, lang in rows[200:]}
    got = language_id.identify(labelled.where("doc_id >= 200"), model).collect()
    assert sum(held_out[x["doc_id"]] == x["lang_pred"] for x in got) >= 95
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "12 !"), (3, "12 ½ ²")], "doc_id long, text string")
    assert {x["lang_pred"] for x in language_id.identify(odd, model).collect()} == {"und"}
    assert language_id.fit_language_model(nothing).languages == []


def test_quotations_rebuild_conversations(spark):
    # Messages made up for the test.
    rows = [(1, "Shall we meet?"), (2, "> Shall we meet?\nYes, at noon."), (3, "Other topic"), (4, ">> Shall we meet?\n> Yes, at noon.\nFine."), (5, "> never said\nHm"), (6, None)]
    got = quotation.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: (r["conversation_id"], r["turn"], r["reply_to"], r["text"]) for r in got} == {
        1: (1, 0, None, "Shall we meet?"), 2: (1, 1, 1, "Yes, at noon."), 3: (3, 0, None, "Other topic"), 4: (1, 2, 2, "Fine."), 5: (5, 0, None, "Hm"), 6: (6, 0, None, "")}


def test_quotations_of_common_phrases_stay_in_their_conversation(spark):
    # Conversations made up for the test; their messages alternate, and each quotes the two before it.
    rows, want = [], {}
    for c in range(3):
        said = [f"Question {c}", f"Answer {c}", f"More of {c}", "Thanks!", f"By the way {c}", "Thanks!", f"End of {c}"]
        for t, text in enumerate(said):
            quotes = [f">> {said[t - 2]}"] * (t > 1) + [f"> {said[t - 1]}"] * (t > 0)
            rows.append((10 * t + c, "\n".join([*quotes, "", text])))
            want[10 * t + c] = (c, t)
    rows += [(100 + i, text) for i, text in enumerate(["Hello", "> Hello\nFirst", "Hello", "> Hello\nSecond"])]
    want |= {100: (100, 0), 101: (100, 1), 102: (102, 0), 103: (102, 1)}
    got = quotation.link_quotations(spark.createDataFrame(rows, "message_id long, text string").repartition(3)).collect()
    assert {r["message_id"]: (r["conversation_id"], r["turn"]) for r in got} == want


def test_rare_languages_are_learned(spark):
    greek = "καλημέρα σε όλους τους φίλους μας εδώ " * 10
    common = spark.range(20_000).selectExpr("id AS doc_id", "concat('the thing was there ', id) AS text", "'en' AS lang")
    rare = spark.createDataFrame([(20_000, greek, "el")], common.schema)
    model = language_id.fit_language_model(common.union(rare))
    asked = spark.createDataFrame([(1, "όλους τους φίλους"), (2, "there was the thing")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify(asked, model).collect()} == {1: "el", 2: "en"}


def test_documents_are_kept_if_no_language_is_given(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (None, "more words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {rows[0], rows[3]}


def test_token_ids_carry_the_language_that_was_found(spark):
    """Texts and their languages are made up for the test."""
    texts = {"en": "there was the thing that they wanted to have ", "de": "das war nicht die Sache die wir haben wollten "}
    rows = [(i, texts[lang] * (i % 5 + 1), None if i < 2 else lang) for i, lang in enumerate(["en", "de"] * 40)]
    docs = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert got == {i: ["en", "de"][i % 2] for i in range(80)}


def test_workers_get_few_whole_documents_at_once(spark, monkeypatch, tmp_path):
    """Each stage sees batches of 1,000 documents at most; other queries of the session keep their batches."""
    spark.range(2500).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))

    def sizes(batches):
        yield from (pa.RecordBatch.from_pydict({"size": [len(b)]}) for b in batches)

    count = lambda docs: docs.coalesce(1).mapInArrow(sizes, "size long")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", lambda spark, docs, data_dir: count(docs))])
    assert sorted(r["size"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [500, 1000, 1000]
    assert [r["size"] for r in count(spark.range(2500)).collect()] == [2500]


def test_word_hashes_across_blocks(texts, monkeypatch):
    whole = words.word_hashes(pa.array(texts, pa.string()))
    monkeypatch.setattr(words, "BLOCK", 64)
    assert all((a == b).all() for a, b in zip(whole, words.word_hashes(pa.array(texts, pa.string()))))
