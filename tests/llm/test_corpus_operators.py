"""Each corpus operator against a brute-force version, on small made-up texts with odd rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from touchline.llm import chat, decontaminate, language, near_duplicates, packing, quality, repeated_passages, secret_scan, toxicity, warc
from touchline.session import job_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, label string, row string, kept string, words string"


def prose(rng, n, letters="abcdefghijklmnop"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def odd_texts():
    """Made-up texts: copies, near copies, a shared passage, nulls, blanks, one very long text, odd characters."""
    rng = random.Random(7)
    base, passage = prose(rng, 120), prose(rng, 50)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, base.upper(), " ".join(near), None, "", " \n\t", "one two", "one two", "é ü x 𝔘nicode", "\x1f\x0b a"]
    texts += [prose(rng, 60) + "\n" + passage + " " + prose(rng, 20) for _ in range(3)]
    texts += ["ab " * 100, "x" * 5000, prose(rng, 30000), "same line\nsame line\nother # line $", *[prose(rng, 80) for _ in range(10)]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Documents whose extra columns have the names that operators might use inside."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 2}" if i % 5 else None, 0, -i, "x", "y", "z", None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


OPERATORS = {
    "near duplicates": near_duplicates.near_duplicates,
    "quality": quality.judge_quality,
    "repeated passages": repeated_passages.remove_repeated_passages,
    "secrets": secret_scan.find_secrets,
    "redaction": secret_scan.redact_secrets,
    "packing": lambda d: packing.pack_documents(d, packing.read_tokenizer(os.environ["TOKENIZER_DIR"])),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_null_or_repeated_ids(spark, docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    odd = docs.where("doc_id < 4").unionByName(docs.where("doc_id IN (0, 4)")).unionByName(docs.where("doc_id IN (1, 5)").withColumn("doc_id", F.lit(None).cast("long")))
    assert OPERATORS[name](odd).count() == 8


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(docs):
    sets = {i: shingles(t) for i, t in enumerate(odd_texts())}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_a_large_group_of_near_copies_becomes_one_component(spark):
    rng = random.Random(1)
    base = prose(rng, 150).split()
    rows = []
    for i in range(1500):
        words = list(base)
        words[rng.randrange(150)] = f"w{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("component_id = 0").count() == 1500


def test_linked_sets_agree_on_more_parts_than_are_ignored():
    rng = random.Random(10)
    for percent in (80, 85):
        for n in [*range(5, 40), 150, 700]:
            words = prose(rng, n + 4).split()
            cut = n * (100 - percent) // 100
            for text in (words[: n + 4 - cut], [*words[: n // 2], "new", *words[n // 2 + 1 :]]):
                a, b = shingles(" ".join(words)), shingles(" ".join(text))
                if a == b or 100 * len(a & b) < percent * len(a | b):
                    continue
                keys = [set(), set()]
                for k, t in enumerate((words, text)):
                    for found in near_duplicates._part_keys(percent)(iter([pa.record_batch({"id": [k], "text": [" ".join(t)]})])):
                        keys[k] |= set(zip(found["part"].to_pylist(), found["up"].to_pylist(), strict=True))
                shared = [len({p for p, up in keys[0] if up == x} & {p for p, up in keys[1] if up == y}) for x in (0, 1) for y in (0, 1)]
                assert max(shared) > near_duplicates.SPARE_PARTS, (percent, n)


def test_documents_that_meet_in_several_parts_are_compared_once():
    def rows(parts, lowest):
        at = [(part, i) for part in parts for i in range(3)]
        n = len(at)
        ids = pa.array([i for _, i in at])
        columns = {"part": pa.array([p for p, _ in at]), "low": pa.array([0] * n), "high": pa.array([0] * n), "share": pa.array([0] * n)}
        columns |= {"id": ids, "label": ids, "wide": pa.array([b"w" * near_duplicates.WIDE] * n), "lowest": pa.array([lowest[i] for _, i in at])}
        return pa.RecordBatch.from_pydict(columns)

    compare = near_duplicates._compared(0.8)
    # document 2 lists no part in common with the others, so it is found wherever it is met
    found = compare(iter([rows([-4, 7], [[-4, 7], [-9, -4, 7], [5]]), rows([9], [[-4, 7], [-9, -4, 7], [5]])]))
    pairs = sorted((a, b) for batch in found for a, b in zip(*batch.to_pydict().values(), strict=True))
    assert pairs == [(0, 1)] + [(0, 2)] * 3 + [(1, 2)] * 3


def test_near_copies_in_a_crowd_of_similar_documents_are_linked(spark):
    # made-up documents that share most of a text, yet too little for a link; every fifth has a copy with other last words
    rng = random.Random(11)
    base = prose(rng, 60)
    own = [prose(rng, 8).split() for _ in range(1500)]
    texts = [" ".join([base, *w]) for w in own] + [" ".join([base, *w[:4], prose(rng, 4)]) for w in own[:300]]
    assert 100 * len(shingles(texts[0]) & shingles(texts[1500])) >= 85 * len(shingles(texts[0]) | shingles(texts[1500]))
    assert 100 * len(shingles(texts[0]) & shingles(texts[1])) < 85 * len(shingles(texts[0]) | shingles(texts[1]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i % 1500 for i in range(1800)}


def test_pipeline_drops_documents_that_share_four_fifths(spark):
    base = prose(random.Random(9), 54).split()
    texts = [" ".join(base), " ".join([*base[:27], "changed", *base[28:]]), " ".join([*base[:15], "x", *base[16:35], "y", *base[36:]])]
    assert len(shingles(texts[0]) & shingles(texts[1])) / len(shingles(texts[0]) | shingles(texts[1])) == 45 / 55
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.deduplicated(spark, docs, "").collect()} == {0, 2}


def test_pipeline_stages_decide_by_row(spark, sf0001):
    """Copies go and clean rows stay, also where ids are null or repeated."""
    a, b, c = (prose(random.Random(i), 60) for i in (21, 22, 23))
    leak = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("text IS NOT NULL").orderBy(F.desc(F.length("text"))).first().text
    rows = [(1, a), (1, a), (1, b), (None, b), (None, c), (2, None), (2, f"{c[:200]} {leak}"), (None, f"{b[:200]} {leak}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.deduplicated(spark, docs, sf0001)
    assert kept.columns == docs.columns and Counter(r.text for r in kept.collect()) == Counter({t for _, t in rows})
    clean = corpus_pipeline.decontaminated(spark, docs, sf0001)
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.limit(6).collect()))


def test_quality_measures_equal_plain_counting(docs):
    for r in quality.judge_quality(docs).collect():
        text = odd_texts()[r["doc_id"]] or ""
        words, seen, dup = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            dup += bool(WORD.search(line)) and line in seen
            seen.add(line)
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        twice = {j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(twice))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 50 or 100 * len(twice) > 50 * len(words))


def test_documents_made_of_a_hosts_boilerplate_are_rejected(spark):
    rng = random.Random(2)
    notice = prose(rng, 60)
    rows = [(i, f"{notice}\n{prose(rng, 20 if i < 20 else 100)}", "host") for i in range(40)] + [(40, notice, "elsewhere")]
    kept = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20, 41))


def test_repeated_passages_equal_a_count_of_all_windows(docs):
    words = {i: WORD.findall(t or "") for i, t in enumerate(odd_texts())}
    windows = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for r in repeated_passages.remove_repeated_passages(docs).collect():
        own = words[r["doc_id"]]
        gone = {j for i in range(len(own) - 34) if windows[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (r["n_words"], r["n_removed"]) == (len(own), len(gone))
        assert r["kept_text"] == " ".join(w for i, w in enumerate(own) if i not in gone)


# made-up credentials
SECRETS = ["token=token: abcdefghij", 'API_KEY = "0123456789ab" AKIAABCDEFGHIJKL', "é passwd:short x", "secret=AKIAABCDEFGHIJKLMN", "f" * 31 + " " + "0a" * 20, "pass word", None]


def test_secrets_equal_plain_search_and_leave_nothing_after_redaction(spark):
    texts = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    plain = [(r.kind, re.compile(r.pattern, re.ASCII), r.group, r.chars) for r in secret_scan.RULES]
    for row in secret_scan.find_secrets(texts).collect():
        text = SECRETS[row["doc_id"]] or ""
        expected = sorted((m.start(), n, k, m.end()) for n, (k, p, g, c) in enumerate(plain) for m in p.finditer(text) if len(m[g]) >= c)
        assert [tuple(s) for s in row["spans"]] == expected
    clean = secret_scan.redact_secrets(texts)
    assert secret_scan.find_secrets(clean).where("size(spans) > 0").count() == 0
    assert [r["text"] for r in clean.where("doc_id IN (2, 5, 6)").orderBy("doc_id").collect()] == [SECRETS[i] for i in (2, 5, 6)]


def test_nothing_is_left_of_private_keys(spark):
    body = "MIIBmadeUpForThisTest\nQkFTRTY0\n"
    begin, end = "-----BEGIN RSA PRIVATE KEY-----\n", "-----END RSA PRIVATE KEY-----"
    texts = [f"a {begin}{body}{end} b {begin}{body}{end}\nc", f"a {begin}{body}", begin.strip(), f"{begin}{body * 20000}{end}"]
    clean = secret_scan.redact_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["text"] for r in clean.orderBy("doc_id").collect()] == ["a [SECRET] b [SECRET]\nc", "a [SECRET]", "[SECRET]", "[SECRET]"]


def test_mandatory_trigrams():
    assert secret_scan.mandatory_trigrams("ab?cdef") == [frozenset({"cde", "def"})]
    assert secret_scan.mandatory_trigrams("(abc|x)[0-9]+") == []


def test_formatted_conversations_read_back(spark):
    # made-up turns that quote control strings, repeat roles and miss values
    turns = [(1, 2, "assistant", r"a<s>b<\s>c"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 3, "assistant", "<"), (2, None, None, None), (2, 1, "[INST]", ""), (None, 1, "user", "x")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] or 0)):
        expected[conv].append((role or "", text or ""))
    read = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    for r in read.collect():
        assert [tuple(t) for t in r["t"]] == expected[r["conv_id"]]
        assert r["l"] == "".join(t for role, t in expected[r["conv_id"]] if role == "assistant")


def test_archived_pages_read_back(spark):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "ü\r\n\r\nx" * 400000), (None, "u", "alone")]
    folder = "file://" + job_folder(spark, "warc-test").removeprefix("file:")
    index = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    back = {r["id"]: (r["record_type"], r["refers_to"], r["payload"]) for r in warc.read_archive(index, folder).collect()}
    assert back == {1: ("revisit", 2, None), 2: ("response", None, "same"), 3: ("revisit", 4, None), 4: ("response", None, ""), 5: ("response", None, pages[4][2]), None: ("response", None, "alone")}
    headers, payload = warc.read_record(index, folder, 2)
    assert payload == b"same" and headers["WARC-Type"] == "response"


def test_packed_sequences_hold_every_document(spark, docs):
    content = packing.read_tokenizer(os.environ["TOKENIZER_DIR"])
    pieces = packing.pack_documents(docs, content, with_ids=True).collect()
    whole, plain = defaultdict(list), Tokenizer.from_str(content)
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(whole[r["doc_id"]]) and r["length"] == len(r["ids"]) <= 4096
        whole[r["doc_id"]] += r["ids"]
    assert dict(whole) == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(odd_texts())}
    ends = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096 and len(ends) <= sum(ends.values()) / 4096 + 2


def test_word_ids_equal_the_tokenizers(monkeypatch):
    """Made-up texts that quote control tokens and the mark between words, with a store that overflows."""
    monkeypatch.setattr(packing, "WORDS_KEPT", 300)
    content, rng = packing.read_tokenizer(os.environ["TOKENIZER_DIR"]), random.Random(4)
    for as_text in (False, True):
        plain, store = Tokenizer.from_str(content), packing.WordIds(content, as_text)
        plain.encode_special_tokens = as_text
        for _ in range(12):
            odd = ["<|endoftext|>", "x<|startoftext|>y", "don't", "É½", "\u00a0", "a\u00a0b", *["\x01"] * rng.randint(0, 1)]
            texts = [" ".join(rng.sample([*prose(rng, 60).split(), "again", "and", *odd], 40)) for _ in range(5)]
            ids, first = store.tokens(pa.array(texts))
            found = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
            assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_dominating_sets_never_cost_a_sequence():
    def fewest(sizes, room):
        best = len(sizes)

        def place(i, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if i == len(sizes):
                best = len(bins)
                return
            for k in {b: k for k, b in enumerate(bins) if b + sizes[i] <= room}.values():
                place(i + 1, [*bins[:k], bins[k] + sizes[i], *bins[k + 1 :]])
            place(i + 1, [*bins, sizes[i]])

        place(0, [])
        return best

    rng = random.Random(4)
    for _ in range(300):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = np.bincount(sizes, minlength=21)
        fixed = sum(times for _, times in packing.fix_dominating_sets(counts, 20))
        left = [s for s in range(20, 0, -1) for _ in range(counts[s])]
        assert fixed + fewest(left, 20) == fewest(sizes, 20), sizes


def test_benchmark_passages_are_found_with_edits_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (12, 40, 90)] + ["short", None]
    rows = [(100, None), (101, ""), (102, prose(rng, 500)), (103, items[0])]
    for i, item in enumerate(items[:3]):
        edited = list(item.upper())
        for _ in range(len(edited) // 40):
            edited[rng.randrange(len(edited))] = "q"
        rows.append((i, prose(rng, 40) + " é " + "".join(edited).replace(" ", ",\n") + " " + prose(rng, 10)))
    found = decontaminate.benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 1), (2, 2), (103, 0)}


def test_short_benchmark_items_are_found_as_whole_words_only(spark):
    items = [(1, "Who won in 1966?"), (2, "aaaaaaaa"), (3, "Yes."), (4, None), (5, "Où est la gare ?")]
    texts = [
        "Quiz: who won, in 1966",
        "Who won in 1966",
        "who won in 19667 times",
        "Somewho won in 1966",
        "who win in 1966",
        "baaaaaaaa aaaaaaaa yes",
        "aaaaaaaaa",
        "who won in",
        "1966",
        "",
        None,
        "- où est la GARE",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["start"], r["end"], r["edits"]) for r in decontaminate.benchmark_passages(docs, benchmark).collect()}
    assert found == {(0, 1): (6, 22, 0), (1, 1): (0, 15, 0), (5, 2): (10, 18, 0), (11, 5): (2, 16, 0)}


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 30, "abcdefg" if i % 2 else "nopqrstu"), "one" if i % 2 else "two") for i in range(60)]
    train = spark.createDataFrame(rows[:40], "doc_id long, text string, lang string")
    detect = language.language_detector(spark, *language.train_language_model(train))
    test = spark.createDataFrame([*rows[40:], (90, None, "und"), (91, "12 !?", "und"), (92, "", "und")], train.schema)
    assert test.select("lang", detect("text").alias("d")).where("lang = d.lang_pred AND d.score BETWEEN 0 AND 1").count() == 23
    nothing = language.language_detector(spark, *language.train_language_model(train.limit(0)))
    assert test.select(nothing("text").alias("d")).where("d.lang_pred = 'und' AND d.score = 0").count() == 23


def test_nearest_examples_are_exact_and_scores_follow_labels(spark):
    rng = random.Random(8)
    # made-up documents; "grr" and "bah" stand for insults
    rows = [(i, prose(rng, 30) + (" Grr, bah" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.build_index(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    score = toxicity.toxicity_scorer(spark, index)
    test = spark.createDataFrame([("you GRR", 1), ("kind words", 0), (None, 0), ("", 0)], "text string, toxic int")
    assert test.select("toxic", score("text").alias("s")).where("toxic = cast(s.score >= 0.5 AS int)").count() == 4
    rng = np.random.default_rng(3)
    vectors = rng.random((500, 6)) * (rng.random((500, 6)) < 0.4)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    made = toxicity.Index(np.arange(6, dtype=np.uint64), np.ones(6), np.arange(500), np.zeros(500), np.ones(500), vectors)
    query = made.vector(np.array([1, 4]), np.array([2, 1]))
    best, cosines = made.nearest(np.array([1, 4]), query)
    assert np.allclose(cosines, np.sort(vectors[:, [1, 4]] @ query)[::-1][: len(best)])


def test_pipeline_stages_keep_the_columns(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == columns
    assert 0 < docs.count() <= 200
