from pyspark.sql import functions as F

from murmur.functions import dictionaries as dic
from murmur.functions import text as tx
from murmur.runtime import read_table
from murmur.sources import chat


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_default_rule_chain_examples(spark, tables):
    rules = dic.load_rule_set(read_table(spark, tables, "text_rules"), "default")
    cases = {
        "I can't WAIT :)": "i can not wait smile",
        "great:)": "greatsmile",
        "lol :P": "lol :p",
        "O:-)": "osmile",
        "@@": "eyeroll",
        "@Bob sooooo goood!!!": "USR soo good!!",
        "1000 pts": "100 pts",
        "see http://t.co/ab now it is ok": "see URLs ok",
        "awww that is cute": "aURL is cute",
        "gg #Win now": "gg  now",
    }
    got = one_col(spark, list(cases), lambda c: tx.normalize_text(c, rules))
    assert got == list(cases.values())


def test_corrected_rules_and_nulls(spark, tables):
    rules = dic.load_rule_set(read_table(spark, tables, "text_rules"), "corrected")
    got = one_col(spark, [":P nice", "see http://t.co/as now", None], lambda c: tx.normalize_text(c, rules))
    assert got == ["raspberry nice", "see URL now", None]


def test_whitespace_rules_are_unicode_aware(spark):
    # Tab, no-break space and a line break all count as white space.
    got = one_col(spark, ["a \tb\nc  ", "  "], tx.collapse_whitespace)
    assert got == ["a b c ", " "]
    toks = one_col(spark, ["x y\tz ", "", None], tx.tokenize_whitespace)
    assert toks == [["x", "y", "z"], [], None]


def test_squeeze_repeats_counts_code_points(spark):
    got = one_col(spark, ["\U0001F600\U0001F600\U0001F600!!!", "aaa bbbb 1000"], tx.squeeze_repeats)
    assert got == ["\U0001F600\U0001F600!!", "aa bb 100"]


def test_tokenizers(spark):
    assert one_col(spark, ["Déjà vu, a GG_1!"], tx.tokenize_words) == [["déjà", "vu", "gg_1"]]
    assert one_col(spark, ["café\tok x-y"], tx.tokenize_alnum) == [["caf", "\tok", "x", "y"]]


def test_word_ngrams_shortest_first(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), (None,)], "t array<string>")
    got = [r[0] for r in df.select(tx.word_ngrams(F.col("t"), 1, 3)).collect()]
    assert got == [["a", "b", "c", "a b", "b c", "a b c"], ["a"], None]


def test_stem_words_applies_once(spark):
    stems = {"playing": "play", "play": "pla"}
    got = one_col(spark, ["Playing  play\tx", "", None], lambda c: tx.stem_words(tx.lowercase(c), stems))
    assert got == ["play pla x", "", None]


def test_name_emoji_longest_match(spark):
    names = {"\U0001F44F": "clap", "\U0001F44F\U0001F3FD": "clapping_medium", "❤️": "red_heart"}
    got = one_col(spark, ["\U0001F44F\U0001F3FD\U0001F44F x❤️ ❤", None], lambda c: tx.name_emoji(c, names))
    assert got == [":clapping_medium::clap: x:red_heart: ❤", None]


def test_parse_chat_lines(spark):
    rows = [
        (1, ":ann!ann@ann.chat.example PRIVMSG #arena :nice one @bob\r\n"),
        (2, "PING :tmi.chat.example\r\n"),
        (3, ""),
        (4, ":bob!bob@bob.chat.example PRIVMSG #arena no colon"),
        (5, ":cy!cy@cy PRIVMSG #arena : spaced :text \n"),
        (6, ":tmi.chat.example 001 ann :Welcome"),
    ]
    lines = spark.createDataFrame(rows, "seq long, line string").withColumn("channel", F.lit("x")).withColumn(
        "ts", F.current_timestamp())
    got = {r.seq: (r.username, r.channel, r.message) for r in chat.parse_chat_lines(lines).collect()}
    assert got == {1: ("ann", "arena", "nice one @bob"), 5: ("cy", "arena", " spaced :text ")}


def test_decode_envelopes(spark):
    good = '{"message":"{\\"username\\":\\"ann\\",\\"message\\":\\"nice one\\",\\"engagement\\":\\"1.5\\",\\"timestamp\\":1645725413814.923,\\"source\\":\\"chat\\"}"}'
    # Made-up records for the test: a repeat, broken JSON, no timestamp, a null text, a string time.
    no_ts = '{"message":"{\\"username\\":\\"b\\",\\"message\\":\\"x\\"}"}'
    null_text = '{"message":"{\\"username\\":null,\\"message\\":null,\\"engagement\\":\\"nan\\",\\"timestamp\\":\\"1645725413815.5\\"}"}'
    rows = [(10, "k", good), (11, "k", good), (12, "k", "{broken"), (13, "k", no_ts), (14, None, null_text),
            (15, "k", '{"message":"plain text"}')]
    env = spark.createDataFrame(rows, "offset long, key string, value string")
    got = {r.seq: r for r in chat.decode_envelopes(env).collect()}
    assert sorted(got) == [10, 14]
    r = got[10]
    assert (r.channel, r.username, r.message, r.engagement, r.source) == ("k", "ann", "nice one", 1.5, "chat")
    assert int(r.ts.timestamp() * 1000) == 1645725413814
    assert got[14].channel is None and got[14].message is None and got[14].engagement is None
    rejects = {r.offset: r.reason for r in chat.envelope_rejects(env).collect()}
    assert set(rejects) == {12, 13, 15}


def test_envelope_round_trip(spark):
    events = spark.createDataFrame(
        [(1, "arena", "ann", 'say "hi"\t\\ café \U0001F600', 0.25)],
        "seq long, channel string, username string, message string, engagement double",
    ).withColumn("ts", F.to_timestamp(F.lit("2026-03-02 10:00:00.123")))
    env = chat.encode_envelopes(events).withColumnRenamed("seq", "offset")
    back = chat.decode_envelopes(env).first()
    assert back.message == 'say "hi"\t\\ café \U0001F600'
    assert back.engagement == 0.25 and back.channel == "arena" and back.source == "chat"


def test_filtered_ngrams_do_not_read_the_text_again_for_each_place(spark):
    df = spark.createDataFrame([("one two three",), (None,)], "t string")
    grams = tx.add_ngrams(df, tx.tokenize_words("t"), 1, 2, "g").filter("g is not null")
    assert [r.g for r in grams.collect()] == [["one", "two", "three", "one two", "two three"]]
    plan = grams._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") <= 2
