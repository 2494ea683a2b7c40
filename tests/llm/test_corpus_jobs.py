"""Each corpus job on small made-up rows, odd ones included, against the plain way to do it."""

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.fs
import pytest
import xxhash
from pyspark.sql import functions as F

from cinderlake.llm import byte_bpe, html_text, packing, quality, simhash, token_counts, token_files, toxicity, vector_search
from cinderlake.llm.chat import parse_transcripts, train_roles
from cinderlake.llm.encoding import pack_ids, text_encoder, tokenizer_file

WORD_BPE, BYTE_BPE, PIECES, RANKS = (tokenizer_file(name) for name in (
    "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"))
# Made-up texts: nothing at all, odd white space, special strings, several scripts, repeats, one very long text.
TEXTS = [None, "", " ", "\n", "a  b\n c \n\n d ", "It's 12 o'clock!! ***", "x<|endoftext|> y </s> <unk>", "Éá ß ½ ΑΣ 日本語 🙂　z",
         "same words here", "same words here", "line\nline\nline", "▁a ▁▁b", "the cat sat on the mat and " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other", "column") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, extra int")


def ids_of(tokenizer, text, end):
    return pack_ids([*text_encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, end])


def test_token_files_read_back_in_order_and_by_document(spark, docs, empty, scratch):
    files = token_files.write_token_files(docs, WORD_BPE, scratch, end_id=2)
    rows = sorted(token_files.read_token_files(spark, files).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        assert (row.start, bytes(row.ids)) == (start, ids_of(WORD_BPE, text, 2))
        start += len(row.ids) // 4
    store, path = pyarrow.fs.FileSystem.from_uri(files.first().path)
    with store.open_input_file(path) as source:
        reader = token_files.TokenFileReader(source, source.size())
        last = len(reader.doc_ids) - 1
        assert reader.document(last) == ids_of(WORD_BPE, TEXTS[reader.doc_ids[last]], 2)
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, WORD_BPE, scratch, 2)).count() == 0


def test_packing_holds_every_token_once_with_one_gap_per_task(docs, empty):
    pieces = packing.pack_documents(docs.coalesce(1), BYTE_BPE, window=64, block_tokens=3000).collect()
    for doc_id, text in enumerate(TEXTS):
        mine = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        assert b"".join(ids for _, ids in mine) == ids_of(BYTE_BPE, text, 0)
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id] and p.length == len(p.ids) // 4
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 64 and sum(n < 64 for n in used.values()) <= len(used) // 20 + 1
    assert packing.pack_documents(empty, BYTE_BPE).count() == 0


def test_least_squares_finds_the_mix_of_combinations():
    table = packing.window_combinations(8)
    mix = np.zeros(table.shape[1])
    mix[[0, 3, 6]] = 5, 2, 7
    found = packing.non_negative_least_squares(table, table @ mix)
    assert (found >= 0).all() and np.allclose(table @ found, table @ mix)


def test_segments_equal_repeated_search_for_the_best_run():
    def by_search(scores, at=0):
        runs = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best = max(runs, default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return by_search(scores[:a], at) + [(at + a, at + b, best[0])] + by_search(scores[b:], at + b)

    random = np.random.default_rng(5)
    for _ in range(200):
        scores = random.normal(-0.2, 1, 12)
        found, expected = toxicity.segments(scores), by_search(scores.tolist())
        assert [run[:2] for run in found] == [run[:2] for run in expected]
        assert np.allclose([run[2] for run in found], [run[2] for run in expected])


def test_toxicity_is_learned_and_located(spark, empty):
    random = np.random.default_rng(3)
    plain = [" ".join(random.choice(["river", "stone", "green", "walk", "light"], 60)) for _ in range(400)]
    # "grumblefool" stands for an insult; the word is made up for the test.
    texts = [text + " you grumblefool grumblefool" if i % 4 == 0 else text for i, text in enumerate(plain)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(401, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert all((scored[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    passage = scored[300].passages[0]
    assert "grumblefool" in texts[300][passage.start:passage.end]
    assert scored[400].score == scored[401].score < 0.5
    untaught = toxicity.train_toxicity(docs, labels.limit(0))
    assert {r.score < 0.5 for r in toxicity.score_toxicity(docs, untaught).collect()} == {True}
    assert toxicity.score_toxicity(empty, untaught).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    model = token_counts.load_model(PIECES)
    for row in token_counts.count_tokens(docs, PIECES).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text))), text[:50]
    assert token_counts.count_tokens(empty, PIECES).count() == 0


def test_nearest_vectors_equal_a_full_search(spark):
    random = np.random.default_rng(1)
    vectors = [random.normal(size=8).round(1).tolist() for _ in range(300)]
    vectors[7:40] = [vectors[0]] * 33
    odd = [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1003, [1.0, 2.0]), (1010, [float("inf")] * 8)]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").repartition(4)
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    expected = set()
    for query in range(0, 300, 10):
        best = sorted((-int(whole[query] @ whole[i]), i) for i in range(300) if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = vector_search.top_k(table, F.col("vec_id") % 10 == 0, query_block=8, block=32).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_repeated_query_rows_are_asked_once_and_found_rows_keep_their_copies(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [2.0, 0.0]), (1, [3.0, 1.0]), (1, [3.0, 1.0]), (2, [1e6, 5.0]), (3, [-1.0, 0.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("part", F.lit("extra")).withColumn("ids", F.lit(1))
    found = vector_search.top_k(table, F.col("vec_id") == 0, k=3, block=2)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 256 * 256 * 10**6), (0, 2, 1, 3 * 256**2), (0, 3, 1, 3 * 256**2)]


def test_roles_of_unmarked_turns_are_recovered(spark):
    # Made-up chats: users ask short questions, the assistant answers at length, every third answer has no marker.
    def chat(i):
        lines = []
        for turn in range(4):
            lines.append((f"User: what about topic {i} {turn}?", "user", True))
            marker = "" if (i + turn) % 3 == 0 else "Assistant: "
            lines += [(marker + "Well, " + "this matters a great deal " * 6, "assistant", True), ("and more besides.", "assistant", False)]
        return lines

    rows = [(i, "\n".join(line for line, _, _ in chat(i)), chat(i)) for i in range(30)] + [(30, None, None), (31, " \n", [])]
    made = spark.createDataFrame(rows, "id int, text string, lines array<struct<line: string, role: string, opens: boolean>>")
    parsed = {r.id: r for r in parse_transcripts(made, train_roles(made.where("id < 20"))).collect()}
    assert all([t.role for t in parsed[i].turns] == ["user", "assistant"] * 4 for i in range(20, 30))
    assert parsed[21].chat.startswith("<|user|>\nwhat about topic 21 0?\n<|end|>\n<|assistant|>\nWell,")
    assert [(parsed[i].turns, parsed[i].chat) for i in (30, 31)] == [([], "")] * 2


def test_lines_within_a_turn_keep_what_looks_like_a_speaker(spark):
    # Made-up chats: every answer holds a line of code and a result that begin like speaker markers.
    lines = [("User: what is it?", "user", True), ("Assistant: Let me see.", "assistant", True), ("a: int", "assistant", False),
             ("Answer: 42", "assistant", False)] * 3
    rows = [(i, "\n".join(line for line, _, _ in lines), lines) for i in range(10)]
    made = spark.createDataFrame(rows, "id int, text string, lines array<struct<line: string, role: string, opens: boolean>>")
    for row in parse_transcripts(made, train_roles(made)).collect():
        assert [tuple(t) for t in row.turns] == [("user", "what is it?"), ("assistant", "Let me see.\na: int\nAnswer: 42")] * 3


def test_quality_measures_equal_a_plain_count(docs, empty):
    for row in quality.judge_quality(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed and not row.kept
    assert quality.judge_quality(empty).count() == 0


def test_stop_words_are_asked_only_of_languages_with_a_list(spark):
    polish = """Wczoraj rano poszliśmy nad rzekę, gdzie mgła jeszcze leżała między drzewami. Stary rybak opowiadał dzieciom o wielkim
    szczupaku, którego złowił przed laty. Potem zaczął padać deszcz, więc schowaliśmy się pod mostem i czekaliśmy na słońce. Wieczorem
    babcia ugotowała gorącą zupę grzybową, a dziadek rozpalił ogień w kominku. Wszyscy byli zmęczeni, lecz bardzo szczęśliwi, ponieważ
    taki dzień zdarza się rzadko, szczególnie późną jesienią."""
    rows = [(i, polish, lang) for i, lang in enumerate(["pl", None, "en", "de-AT", "est"])]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.kept for r in judged.collect()} == {0: True, 1: True, 2: False, 3: False, 4: True}
    assert judged.drop("lang").count() == 5 and quality.judge_quality(judged.select("text")).where("kept").count() == 5


def test_pages_lose_what_stands_aside_and_keep_their_whole_article(spark):
    def page(i):
        return (f"<html><head><title>t</title></head><body><nav><a>Menu {i}</a></nav><article><h1>Story {i}</h1><p>Our site &amp; you</p>"
                f"<div class='cookie-notice'>Accept {i}</div><p>Fish &amp;\n chips <b>{i}<br></p><script>x</script></article>"
                f"<div class=comments><p>First!</p></div><footer>{i}</footer>")

    rows = [(i, "http://News.example.com/a?b", page(i)) for i in range(12)] + [(20, None, None), (21, "http://x.example.com", ""),
            (22, "http://one.example.com", page(22)), (23, "http://one.example.com", "plain < text")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3\nOur site & you\nFish & chips 3"
    assert found[22] == "Story 22\nOur site & you\nFish & chips 22"
    assert (found[20], found[21], found[23]) == ("", "", "plain < text")


@pytest.mark.parametrize("page", [
    "<body style='overflow:hidden'><p>Kept</p>", "<article aria-hidden=false><p>Kept</p></article>", "<p title='Hidden gems' data-id=ad>Kept</p>",
    "<article><section id='social-history'><p>Kept</p></section></article>", "<article><h2 id=notice-period>Kept</h2></article>",
    "<article><div class='entry-header'><h1>Kept</h1></div></article>", "<h2 id='cookies'>Kept</h2>", "<div class='entry-header'>Kept</div>",
    "<p>Kept</p><p HIDDEN>x</p><div class='post site-footer'>x</div><div id=sidebar>x</div><div role='navigation'>x</div>"])
def test_attributes_hide_text_only_by_their_own_meaning(page):
    assert [text for _, text in html_text.read_page(page)[1]] == ["Kept"]


@pytest.mark.parametrize("page, texts", [
    ("<article><h2>Title <button>Copy</button></h2><p>Long text <span class='ad'>x</span> goes on</p></article>", ["Title", "Long text goes on"]),
    ("<article><h2>Title <button><div>Copy</div></button> of it</h2><p>One <select><option>x<option>y</select>two</article>", ["Title of it", "One two"]),
    ("<article><p>One <span class=ad>x<p>Two</p></article><p>x", ["One", "Two"]), ("One<div class=ad>x</div>two", ["One", "two"])])
def test_text_around_a_side_element_stays(page, texts):
    assert [text for _, text in html_text.read_page(page)[1]] == texts


def test_each_layout_of_a_host_has_its_own_template(spark):
    # Made-up pages: three layouts told apart by structure or class, a host of four pages, and one article published five times.
    layouts = ["<div><ul><li>{}</ul></div>", "<section><p>{}</section>", "<div class=third><p>{}</div>"]
    rows = [(i, "http://big.example.com/", layouts[i % 3].format(f"Menu {i % 3}") + f"<div><p>Story number {i}</div>") for i in range(36)]
    rows += [(i, "http://small.example.com/", f"<p>Our menu</p><h1>Story number {i}</h1>") for i in range(40, 44)]
    rows += [(i, "http://copies.example.com/", f"<p>One long article, published again and again</p><h1>Part {i}</h1>") for i in range(50, 55)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story number {i}" for i in [*range(36), *range(40, 44)])
    assert all(found[i] == f"One long article, published again and again\nPart {i}" for i in range(50, 55))


def test_byte_bpe_round_trip(spark, docs, empty, scratch):
    docs.write.parquet(f"{scratch}/docs")
    encoding = byte_bpe.load_encoding(RANKS)
    encoded = byte_bpe.encode_texts(spark.read.parquet(f"{scratch}/docs"), RANKS, chunk_chars=50)
    rows = byte_bpe.decode_ids(encoded, RANKS).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert (bytes(row.ids), bytes(row.decoded)) == (pack_ids(encoding.encode_ordinary(text)), text.encode())
    assert byte_bpe.encode_texts(empty, RANKS).count() == 0


def test_near_copies_equal_all_pairs(spark, docs, empty):
    random = np.random.default_rng(2)
    words = random.choice(list("abcdefghijklmnop"), 300).tolist()
    texts = [*TEXTS, *(" ".join([*words[:i], "changed", *words[i:]]) for i in range(0, 300, 5))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(text, 3, 42) for text in texts]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(298)]
    assert simhash.fingerprint(" ".join(words).upper(), 3, 42) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 298)
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = sorted(simhash.group_near_copies(table).collect())
    assert [r.component_id for r in rows] == group and len(set(group)) < len(texts) - 10
    assert simhash.group_near_copies(empty).count() == 0


def test_the_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "toxicity", "near copies", "packing"]
    packed = corpus_pipeline.run(spark, small_dir).select("doc_id").distinct()
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    assert 0.4 * documents.count() < packed.count() < documents.count()


def test_pipeline_stages_take_documents_without_ids_and_repeated_rows(spark, small_dir, scratch):
    import corpus_pipeline

    random = np.random.default_rng(4)
    # "grumblefool" stands for an insult; the word is made up for the test.
    texts = [" ".join([*random.choice(["river", "stone", "green", "walk", "light"], 60), *["grumblefool"] * (i % 4 == 0) * 2]) for i in range(300)]
    named = spark.createDataFrame([*enumerate(texts), *enumerate(texts[:8])], "doc_id long, text string").withColumn("score", F.lit("extra"))
    odd = named.unionByName(named.withColumn("doc_id", F.lit(None).cast("long")))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, odd, scratch)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) == {None: 231, **{i: 1 + (i < 8) for i in range(300) if i % 4}}

    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = documents.unionByName(documents.withColumn("doc_id", F.lit(None).cast("long")))
    good, single = (stage(spark, documents, small_dir).count() for stage in (
        corpus_pipeline.keep_good_quality, corpus_pipeline.keep_one_of_near_copies))
    assert corpus_pipeline.keep_good_quality(spark, odd, small_dir).count() == 2 * good
    assert corpus_pipeline.keep_one_of_near_copies(spark, odd, small_dir).count() == single


def test_one_row_of_each_group_of_near_copies_stays(spark):
    import corpus_pipeline

    # Made-up texts: one id repeats, one names two texts, and two copies have no id.
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, "quite another text"), (None, "nobody named this"), (None, "nobody named this")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter({rows[0]: 1, rows[3]: 1, rows[4]: 1})


def test_every_job_takes_rows_without_ids(spark, scratch):
    rows = [(None, "one two three"), (None, None), (3, "one two three"), (3, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    results = [packing.pack_documents(docs, BYTE_BPE), token_counts.count_tokens(docs, PIECES), byte_bpe.encode_texts(docs, RANKS),
               simhash.group_near_copies(docs), quality.judge_quality(docs),
               token_files.read_token_files(spark, token_files.write_token_files(docs, WORD_BPE, scratch, end_id=2))]
    for result in results:
        assert Counter(r.doc_id for r in result.collect()) == {None: 2, 3: 2}, result.columns
