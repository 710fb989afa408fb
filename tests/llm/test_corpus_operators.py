"""Corpus operators against brute-force versions on small rows made up for the tests.

The texts, addresses, numbers and credentials below are invented.
"""

import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from murmur.llm import (html_text, language, near_copies, packing, personal_data, repetition, source_mix, spans,
                        substring_dedup, url_filter, version_sketch)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, size string, score string"


@pytest.fixture(scope="module")
def rows():
    """Odd documents: nulls, no words, repeats of rows and ids, a long one, shared passages, near copies."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    shared, long = prose(40), prose(6000)
    texts = [None, "", " \n\t", "one", prose(34), prose(35), shared, f"{prose(9)} {shared} {prose(20)}", long, long + " end",
             f"{shared}\n{shared}", "a a a " * 40, prose(300), prose(3)] + [prose(rng.randint(1, 90)) for _ in range(40)]
    texts += [texts[20], texts[21], texts[12].upper()]
    out = [(i, t, "en" if i % 2 else "fr", f"s{i % 4}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return out + [out[5], (3, "other text of the same id", "en", "s1", "x", "y"), (None, "no id", None, "s2", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def split(text):
    return re.findall(WORD, text or "")


def test_repeated_passages_are_removed(docs, rows):
    seen = Counter(tuple(w[i:i + 35]) for r in rows for w in [split(r[1])] for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, gone = split(text), set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i:i + 35])] > 1:
                gone |= set(range(i, i + 35))
        expected[doc_id, len(words), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = Counter((r.doc_id, r.n_words, r.kept_text) for r in substring_dedup.remove_repeated_passages(docs).collect())
    assert got == expected


def test_versions_are_edited_and_compared(docs, rows):
    result = version_sketch.fingerprint_versions(docs.filter("doc_id <> 3 and doc_id <> 5")).collect()
    texts = [t or "" for i, t, *_ in sorted((r for r in rows if r[0] is not None and r[0] not in (3, 5)), key=lambda r: r[0])]
    by_id = sorted(result, key=lambda r: r.doc_id)
    for row, text, after in zip(by_id, texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        assert (row.n_chars, row.edited_text) == (len(text), text[:len(text) - cut] + after[:cut])
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.fingerprint == row.edited_fingerprint) or text != row.edited_text
    assert np.mean([r.near_edited > r.near_next for r in by_id if r.n_chars > 200]) > 0.9


def test_sketch_difference_counts_unshared_pieces():
    rng = np.random.default_rng(2)
    keys = rng.integers(1, 1 << 62, 900).astype(np.uint64)
    one, other = (keys[:600], np.array([0, 600])), (keys[200:], np.array([0, 700]))
    assert version_sketch.likeness(one, np.array([0]), other, np.array([0]))[0] == pytest.approx(400 / 900)


def test_near_copies_share_a_class(docs, rows):
    def fingerprint(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marked = [(r[0], fingerprint(r[1])) for r in rows]
    classes = {p: {p} for _, p in marked}
    for a in list(classes):
        for b in list(classes):
            if (a ^ b).bit_count() <= 4 and classes[a] is not classes[b]:
                classes[a] |= classes[b]
                for x in classes[a]:
                    classes[x] = classes[a]
    least = lambda p: min((i for i, q in marked if q in classes[p] and i is not None), default=None)
    got = Counter(tuple(r) for r in near_copies.near_copy_classes(docs).collect())
    assert got == Counter((i, f"{p:016x}", least(p)) for i, p in marked)


SEGMENTS = [((1 << width) - 1) << first for first, width in near_copies.segments(2)]
PAIRS_OF_SEGMENTS = {i * 4 + j: (a, b) for i, a in enumerate(SEGMENTS) for j, b in enumerate(SEGMENTS) if i < j}


def test_ring_filter_loses_no_link():
    rng = np.random.default_rng(5)
    flips = [rng.choice(64, rng.integers(0, 9), replace=False) for _ in range(4000)]
    differences = np.array([sum(1 << int(b) for b in bits) for bits in flips], np.uint64)
    found = np.zeros(len(differences), bool)
    for i in range(6):
        for j in range(i + 1, 6):
            masks = [np.uint64(((1 << w) - 1) << a) for a, w in (near_copies.segments(4)[i], near_copies.segments(4)[j])]
            met = np.flatnonzero((differences & (masks[0] | masks[1])) == 0)
            found[met] |= near_copies.alike(differences[met], np.full(len(met), i * 6 + j), 4)
    assert np.array_equal(found, [len(bits) <= 4 for bits in flips])


def test_large_groups_are_linked_like_small_ones():
    rng = np.random.default_rng(3)
    near = np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 90).astype(np.uint64))
    prints = np.unique(np.concatenate([near, rng.integers(0, 1 << 62, 90).astype(np.uint64)]))
    links = []
    for pair, (one, other) in PAIRS_OF_SEGMENTS.items():
        groups = defaultdict(list)
        for x in prints:
            groups[int(x) & one, int(x) & other].append(x)
        links += [link for group in groups.values() for link in near_copies.links(np.array(group), pair, 2)]
    reach = {int(p): int(p) for p in prints}
    find = lambda x: x if reach[x] == x else find(reach[x])
    for a, b in links:
        reach[find(a)] = find(b)
    pairs = [(a, b) for a in map(int, prints) for b in map(int, prints) if 0 < (a ^ b).bit_count() <= 2]
    assert pairs and all(find(a) == find(b) for a, b in pairs) and all((a ^ b).bit_count() <= 2 for a, b in links)


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected[doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    result = packing.pack_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in result) == expected
    places = defaultdict(list)
    for r in result:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) <= math.ceil(sum(r.length for r in result) / 2048) + 1


def test_words_get_the_same_tokens_in_every_block():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    blocks = [["foo) word\" [ip] 3.5 \u0958 <|endoftext|>"], ["foo), word\". [ip]!! 3.5, \u0958. Foo, \u0130. <|ENDOFTEXT|> !!"], ["FOO), foo. 3.5) ),"]]
    words = packing.WordTokens(path)
    for texts in blocks:
        expected = [np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert words.texts(texts) == expected


def test_words_met_again_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 2)
    words, learned = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    encode = words.encode
    monkeypatch.setattr(words, "encode", lambda lines: learned.extend(x for line in lines for x in line.split()) or encode(lines))
    first = words.texts(["often, here once"])
    for other in ("seldom", "rarely", "never"):
        words.texts([f"often, here {other}"])
    assert sorted(learned) == sorted({*learned}) and {"often", "here", "never"} < {*learned}
    assert words.texts(["often, here once"]) == first


def test_bin_completion_finds_perfect_fillings():
    rng = random.Random(8)
    counts = Counter()
    for _ in range(200):  # every sequence is cut into parts, so 200 sequences are enough
        cuts = sorted({0, 100, *rng.sample(range(1, 100), rng.randint(1, 4))})
        counts.update(b - a for a, b in zip(cuts, cuts[1:]))
    assert sum(times for _, times in packing.plan_sequences(counts, 100)) <= 202


def test_packing_plans_are_the_shortest_on_small_inputs():
    def shortest(lengths, capacity):
        """Tries every place for every piece."""
        best = len(lengths)

        def place(at, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if at == len(lengths):
                best = len(rooms)
                return
            for i in {room: i for i, room in enumerate(rooms) if room >= lengths[at]}.values():
                place(at + 1, [*rooms[:i], rooms[i] - lengths[at], *rooms[i + 1:]])
            place(at + 1, [*rooms, capacity - lengths[at]])

        place(0, [])
        return best

    rng, improved = random.Random(3), 0
    for _ in range(300):
        capacity = rng.choice([20, 50, 100])
        lengths = sorted((rng.randint(capacity // 10, capacity * 2 // 3) for _ in range(rng.randint(0, 9))), reverse=True)
        counts = Counter(lengths)
        plan, want = packing.plan_sequences(counts, capacity), shortest(lengths, capacity)
        placed = Counter()
        for filling, times in plan:
            assert sum(size * copies for size, copies in filling) <= capacity
            placed.update({size: copies * times for size, copies in filling})
        assert placed == counts and sum(times for _, times in plan) == want
        assert packing.sequences_needed(counts, capacity) <= want
        improved += sum(times for _, times in packing.best_fit(counts, capacity)) > want
    assert improved


def test_packing_repeats_good_fillings():
    plan = packing.plan_sequences({1360: 300, 850: 1200, 510: 300, 340: 600}, 2048)
    assert sum(times for _, times in plan) == 900


def test_repetition_matches_counted_windows(docs, rows):
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, gone, lines = split(text), set(), [x for x in (text or "").split("\n") if split(x)]
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            gone |= set(range(i, i + 8)) if seen[tuple(words[i:i + 8])] > 1 else set()
        failed = len(words) < 20 or 100 * len(gone) > 30 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(gone), failed] += 1
    result = repetition.repetition_report(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in result) == expected
    assert not any(r.kept and r.base_failed for r in result)


def test_repeated_phrases_and_paragraphs_are_rejected(spark):
    fresh = map("w{}".format, range(10_000))
    prose = lambda n: [next(fresh) for _ in range(n)]
    phrase, paragraph, idiom = prose(7), prose(250), prose(6)
    texts = [[w for _ in range(50) for w in phrase + prose(1)], paragraph + prose(1500) + paragraph, prose(400), idiom + prose(200) + idiom + prose(90)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    result = repetition.repetition_report(docs).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in result)
    assert [r.kept for r in result] == [False, False, True, True]


def test_sources_reach_their_targets(docs, rows):
    result = source_mix.mix_sources(docs).collect()
    assert Counter((r.doc_id, int(r["size"])) for r in result) == Counter((i, len(split(t))) for i, t, *_ in rows)
    assert result[0].score == "y" and sorted(map(str, result)) == sorted(map(str, source_mix.mix_sources(docs.repartition(5)).collect()))
    by_source = defaultdict(list)
    for r in result:
        by_source[r.source].append(r)
    assert sum(x[0].target for x in by_source.values()) == pytest.approx(sum(len(split(r[1])) for r in rows))
    for parts in by_source.values():
        assert abs(sum(r.taken for r in parts) - parts[0].target) <= max(r["size"] for r in parts)
        assert parts[0].target <= 3 * parts[0].source_size + 1e-6 and all(r.taken <= 3 * r["size"] for r in parts)


def test_long_documents_are_drawn_less_often(spark):
    made = [(i, "word " * (400 if i % 4 == 0 else 20), "ab"[i % 2 if i < 600 else 0]) for i in range(1200)]
    result = source_mix.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string"), weights=(1, 2)).collect()
    partly = [r for r in result if r.source == "a"]
    share = lambda long: np.mean([r.copies for r in partly if (r["size"] == 400) == long])
    assert 0 < share(True) < share(False) <= 1
    assert abs(sum(r.taken for r in partly) - partly[0].target) <= 400


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_matches_the_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["1", "24", "@", ".", "-", " ", "+", "a", "b", ".5", "255", "4111111111111111", "é", "(", ")", "\n", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(1500)] + [None, "", "a_b@c.d_e@f.g 1.2.3.4.5.6.7.8"]

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        check = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in found.split(".")),
                "card": 14 <= len(digits) <= 19 and check, "phone": 10 <= len(digits) <= 15}[kind]

    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        expected = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
                          for m in re.finditer(p, row.text or "") if valid(kind, m[0]))
        assert [tuple(x) for x in row.base] == expected


def test_secrets_are_learned_and_hidden(spark):
    rng = random.Random(7)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=30)) + "a1"
    texts = [f'say password={code()} now' for _ in range(30)] + [f"plain chapter{i}number words" for i in range(30)] + ["mail me@mail.example.com now"]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    hidden = [r[0] for r in found.orderBy("doc_id").select(spans.redacted(found["text"], found["spans"], personal_data.KINDS)).collect()]
    assert set(hidden[:30]) == {"say password=[secret] now"} and hidden[30:60] == texts[30:60] and hidden[60] == "mail [email] now"


def test_tokens_with_punctuation_and_identity_numbers_are_secrets(spark):
    rng = random.Random(8)
    part = lambda n: "".join(rng.choices("abcdefghijkXYZ0123456789", k=n))
    kinds = [lambda: f"password: {part(5)}&4q{part(3)}!", lambda: f"token=eyJ{part(20)}.{part(30)}.{part(25)}", lambda: f"ssn: {rng.randint(100, 999)}-45-{rng.randint(1000, 9999)}",
             lambda: f"secret={part(30)}a1"]
    plain = ["see chapter 12-34 of part2 in year2024edition", "password: required", "call at 10:30 or 2024-05-06T10", "room a-12, building 7b"]
    texts = [make() for _ in range(25) for make in kinds] + plain * 25
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    by_text = {r.text: len(r.spans) for r in found}
    assert [by_text[t] for t in texts[:100]] == [1] * 100 and [by_text[t] for t in plain] == [0] * 4


def test_a_text_of_many_numbers_takes_seconds(spark):
    text = " x ".join(map(str, range(200_000)))
    start = time.time()
    assert personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).select(F.size("base")).first()[0] == 0
    assert time.time() - start < 60


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(9)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "er", "un"], "cc": ["é", "oux", "ai"]}
    made = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(30)), name) for i, (name, s) in enumerate(list(sounds.items()) * 60)]
    docs = spark.createDataFrame(made + [(900, None, "aa"), (901, "12 !", "aa"), (None, "kato", None)], "doc_id long, text string, lang string")
    result = language.identify_language(docs).collect()
    held = [r for r in result if r.held_out and r.doc_id < 900]
    assert held and np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in result)
    assert {r.lang_pred for r in result if r.doc_id in (900, 901)} == {"und"}


def test_rare_languages_are_learned(spark):
    rng = random.Random(4)
    make = lambda sounds: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(30))
    made = [(i, make(["ka", "to", "mi"]), "aa") for i in range(2000)] + [(i, make(["sch", "er", "un"]), "bb") for i in range(2000, 2040)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    rare = [r.lang_pred for r in language.identify_language(docs, sample=40, least=20).filter("held_out and lang = 'bb'").collect()]
    assert rare and set(rare) == {"bb"}


def test_urls_follow_rules_then_templates(spark):
    rules = [url_filter.parse_rule(x) for x in ("block a.org/x/", "allow a.org/x/ok", "block b.org/en/1")]
    urls = [f"http://www.B.org/en/{i}" for i in range(100, 200)] + ["http://b.org", "https://a.org/x/ok?q", "https://c.a.org/x/n#t", "a.org/x/", None]
    urls += [f"http://www.b.org/en/{i}" for i in range(20, 25)]
    got = {r.url: r for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert (got["https://a.org/x/ok?q"].verdict, got["https://c.a.org/x/n#t"].rule) == ("allow", "a.org/x/")
    assert (got[None].host, got["a.org/x/"].path, got[None].verdict) == ("", "", "allow")
    assert got["http://www.b.org/en/22"].rule is None and got["http://www.b.org/en/22"].verdict == "block"
    assert got["http://b.org"].verdict == "allow"


def test_templates_block_on_enough_labelled_urls_only(spark):
    rules = [url_filter.parse_rule(x) for x in ("block few.com/de/", "block many.com/s", "allow many.com/t")]
    urls = ["http://few.com/de/1", "http://few.com/en/1", "http://few.com/en/2"]
    urls += [f"http://many.com/{kind}{i}/{k}" for i in range(70) for kind in "stu" for k in range(3)]
    got = {r.url: r for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert len(got) == len(urls) and got["http://few.com/de/1"].verdict == "block"
    assert got["http://few.com/en/1"].verdict == got["http://few.com/en/2"].verdict == "allow"
    sections = {kind: {r.template.split("/")[1] for u, r in got.items() if f"many.com/{kind}" in u} for kind in "stu"}
    assert sections == {"s": {"s0|..|s9"}, "t": {"t0|..|t9"}, "u": {f"u{i}" for i in range(70)}}


def test_main_text_of_odd_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a href='/'>home</a></li><li><a href='/'>news</a></li></ul></nav>"
            "<article><h1>A &amp; B</h1><p>First  line of\n<b>text.<br><p>Second &lt;one&gt;, longer than the first.</article><footer>Imprint, all rights.</footer>")
    table = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (1, page, "x")], "page_id long, html string, text string")
    got = html_text.extract_text(table).orderBy("page_id").collect()
    assert [r.text for r in got] == ["A & B\nFirst line of text.\nSecond <one>, longer than the first."] * 2 + ["", ""]


@pytest.mark.parametrize("tag", ["<svg-icon></svg-icon>", "<template-card>", "<title-bar a='b'></title-bar>", "<svg/>", "<svg a='>' b=\"/\" />",
                                 "<svg a='/'><path d='M0'/>hidden</svg>", "<script src='a'/>hidden</script >"])
def test_text_after_an_icon_or_custom_element_is_read(tag):
    texts = html_text.read_page(f"<p>a</p>{tag}<p>whole article</p>").texts
    assert [text for _, _, text in texts] == ["a", "whole article"]


def test_dropped_nodes_have_no_kept_ones_below():
    rng = random.Random(5)
    parents = [-1] + [rng.randrange(i) for i in range(1, 60)]
    kept = html_text.decode(parents, [rng.gauss(0, 2) for _ in parents], 1.0)
    assert all(kept[p] or not k for p, k in zip(parents[1:], kept[1:]))


@pytest.mark.parametrize("apply", [
    substring_dedup.remove_repeated_passages, version_sketch.fingerprint_versions, near_copies.near_copy_classes, packing.pack_documents,
    repetition.repetition_report, source_mix.mix_sources, personal_data.find_personal_data, language.identify_language])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).collect() == []


def test_empty_page_tables(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "url string"), []).collect() == []
    assert html_text.extract_text(spark.createDataFrame([], "html string")).collect() == []
